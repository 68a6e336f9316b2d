"""Treatment episodes and follow-up exams, compared with plain Python over the clean tables."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from curato.functions.numbers import money_number
from curato.plans import care
from curato.plans.hospital import HospitalRun
from curato.sources.raw import FILE_ORDER


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def run(spark, data):
    return HospitalRun(spark, data)


@pytest.fixture(scope="module")
def visits(run):
    found = {}
    for r in run.visits.table.orderBy(*FILE_ORDER).collect():
        found.setdefault(float(r["id_consulta"]), (float(r["id_paciente"]), r["fecha"]))
    return found


def test_episodes_cover_the_days_of_all_prescriptions(spark, data, run, visits):
    days, starts = defaultdict(Counter), defaultdict(list)
    for r in run.prescriptions.table.collect():
        patient, date = visits[float(r["id_consulta"])]
        length = r["duracion_dias"]
        if date and r["medicamento"] != "Desconocido" and length is not None and 0 < length <= 365:
            starts[patient, r["medicamento"]].append(date)
            days[patient, r["medicamento"]].update(date + dt.timedelta(i) for i in range(math.ceil(length)))
    want = set()
    for key, covered in days.items():
        for first in (d for d in covered if d - dt.timedelta(1) not in covered):
            last = first
            while last + dt.timedelta(1) in covered:
                last += dt.timedelta(1)
            inside = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
            want.add((*key, first, last, len(inside), sum(first <= s <= last for s in starts[key]), sum(covered[d] > 1 for d in inside)))
    got = [tuple(r) for r in care.treatment_episodes(spark, data).collect()]
    assert set(got) == want and len(got) == len(want) > 100
    assert any(r[5] > 2 for r in got)


def test_abnormal_results_find_their_next_exam(spark, data, run, visits):
    measured = run.raw["examenes"].select("archivo", "fila", money_number("resultado").alias("valor")).distinct()
    exams = run.exams.table.join(measured, ["archivo", "fila"]).orderBy(*FILE_ORDER).collect()

    def state(r):
        value, low, high = r["valor"], r["val_ref_min"], r["val_ref_max"]
        if value is None or (low is None and high is None):
            return None
        return "bajo" if low is not None and value < low else "alto" if high is not None and value > high else "normal"

    by_type = defaultdict(list)
    for r in exams:
        if r["valor"] is not None and r["fecha_examen"] and r["tipo_examen"] != "Desconocido":
            by_type[visits[float(r["id_consulta"])][0], r["tipo_examen"]].append(r)
    want = {}
    for r in exams:
        if state(r) in ("bajo", "alto"):
            patient = visits[float(r["id_consulta"])][0]
            same = by_type[patient, r["tipo_examen"]] if r["fecha_examen"] else []
            later = [x for x in same if x["fecha_examen"] > r["fecha_examen"]]
            control = min(later, key=lambda x: x["fecha_examen"], default=None)  # the first in file order on ties
            found = (control["fecha_examen"], (control["fecha_examen"] - r["fecha_examen"]).days, control["valor"], state(control)) if control else (None,) * 4
            want[r["archivo"], r["fila"]] = (patient, r["tipo_examen"], r["fecha_examen"], r["valor"], state(r), *found)
    got = care.abnormal_exam_followup(spark, data).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert any(r["fecha_control"] for r in got) and any(r["fecha_control"] is None for r in got)
