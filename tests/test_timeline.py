"""Timelines of keys that span many tasks. All rows are made up for the test."""

import datetime as dt
import random
from curato.plans.modeling import patient_visit_timeline


def test_every_clean_visit_is_on_one_timeline(spark, data_root):
    rows = patient_visit_timeline(spark, f"{data_root}/sf0.001").collect()
    by_patient = {}
    for r in sorted(rows, key=lambda r: (r["id_paciente"], r["orden"])):
        n, spent = by_patient.get(r["id_paciente"], (0, 0.0))
        assert r["orden"] == n + 1 and abs(r["gasto_acumulado"] - spent - r["gasto"]) < 1e-3
        by_patient[r["id_paciente"]] = r["orden"], r["gasto_acumulado"]
    assert len({(r["archivo"], r["fila"]) for r in rows}) == len(rows) and by_patient[1.0][0] > 20
