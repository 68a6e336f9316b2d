"""Streaming jobs on landing folders the test builds: results equal the batch
rules however the files are batched, and a rerun with the same work folder
after more files land counts nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

import pytest

from curato.streaming import arrivals, jobs

SCHEMA = (
    "id_consulta string, id_paciente string, id_medico string, fecha string, especialidad string, "
    "diagnostico_principal string, diagnostico_secundario string, costo string, archivo string, fila long, cargado_en timestamp_ntz"
)
# Made-up visit export rows for the test: a replayed line, a null key, a
# later row reusing a key with other values, and a late visit.
FILES = {
    "consultas_202001_000.csv": [
        ("1.0", "7.0", "3.0", "2020-01-05", " cardiología", "asma", None, "$100.0"),
        ("2.0", "7.0", "3.0", "05/01/2020", "CARDIOLOGÍA", None, None, "200 aprox"),
        ("2.0", "7.0", "3.0", "05/01/2020", "CARDIOLOGÍA", None, None, "200 aprox"),
        (None, "8.0", "3.0", "2020-01-06", "urgencia", None, None, "x"),
    ],
    "consultas_202002_000.csv": [
        ("1.0", "9.0", "4.0", "2020-02-01", "urgencia", None, None, "999"),
        ("3.0", "9.0", "4.0", "2019-12-30", "NA", None, None, None),
    ],
    "consultas_202003_000.csv": [
        ("4.0", "9.0", "4.0", "31/02/2020", "urgencia", None, None, "50"),
        ("5.0", "9.0", "4.0", "2020-03-02", "urgencia", None, None, "~70"),
    ],
}
LOADED = {name: dt.datetime(2020, i + 2, 3) for i, name in enumerate(FILES)}


def land(spark, folder: str, names: list[str]) -> None:
    """Write each export as its own file, modification times in load order."""
    for name in names:
        rows = [(*r, name, 2 + i, LOADED[name]) for i, r in enumerate(FILES[name])]
        if name == "consultas_202001_000.csv":
            rows[2] = (*rows[2][:9], 3, rows[2][10])  # the replayed line repeats fila 3
        target = f"{folder}/archivo={name}"
        spark.createDataFrame(rows, SCHEMA).drop("archivo").coalesce(1).write.parquet(target)
        stamp = time.time() - 1000 + 10 * list(FILES).index(name)
        for f in os.listdir(target):
            os.utime(os.path.join(target, f), (stamp, stamp))


@pytest.fixture
def schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_first_rows_are_written(spark, schema, tmp_path):
    landing, work = str(tmp_path / "landing"), tmp_path / "work"
    land(spark, landing, list(FILES))
    out = jobs.stream_first_per_key(spark, landing, schema, "consultas", "id_consulta", str(work))
    (table,) = work.glob("runs/*/kept")
    assert sorted(spark.read.parquet(str(table)).collect()) == sorted(out.collect())
    assert all(str(table) in f for f in out.inputFiles())


def test_first_per_key_across_batch_sizes(spark, schema, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, list(FILES))
    want = {("1.0", "consultas_202001_000.csv", 2, 2), ("2.0", "consultas_202001_000.csv", 3, 2),
            ("3.0", "consultas_202002_000.csv", 3, 1), ("4.0", "consultas_202003_000.csv", 2, 1), ("5.0", "consultas_202003_000.csv", 3, 1)}
    for per_batch in (1, 3):
        out = jobs.stream_first_per_key(spark, landing, schema, "consultas", "id_consulta", str(tmp_path / f"w{per_batch}"), per_batch)
        assert {(r.clave, r.archivo, r.fila, r.n_filas) for r in out.collect()} == want


def test_upsert_rerun_after_more_files(spark, schema, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, landing, list(FILES)[:2])
    first = jobs.incremental_visit_upsert(spark, landing, schema, work)
    assert sorted(r.id_consulta for r in first.collect()) == ["1.0", "2.0", "3.0"]
    land(spark, landing, list(FILES)[2:])
    again = jobs.incremental_visit_upsert(spark, landing, schema, work)
    rows = {r.id_consulta: r for r in again.collect()}
    assert sorted(rows) == ["1.0", "2.0", "3.0", "4.0", "5.0"]
    assert rows["1.0"].costo == 100.0 and rows["1.0"].especialidad == "Cardiología"
    assert rows["2.0"].costo == 200.0 and rows["2.0"].fecha == dt.date(2020, 1, 5)
    assert rows["3.0"].especialidad is None and rows["4.0"].fecha is None and rows["5.0"].costo == 70.0


def test_monthly_cost_counts_late_visits_in_their_month(spark, schema, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, list(FILES))
    out = jobs.stream_monthly_specialty_cost(spark, landing, schema, str(tmp_path / "work"), 1)
    got = {(r.anio, r.mes, r.especialidad): (r.n_consultas, r.costo_suma, r.costo_medio) for r in out.collect()}
    assert got == {
        (2020, 1, "Cardiología"): (2, 300.0, 150.0),
        (2019, 12, "Desconocido"): (1, 0.0, None),
        (2020, 3, "Urgencia"): (1, 70.0, 70.0),
    }


def test_file_audit(spark, schema, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, list(FILES))
    out = jobs.stream_file_audit(spark, landing, schema, "consultas", "id_consulta", ["fecha"], ["costo"], str(tmp_path / f"w{uuid.uuid4().hex}"), 2)
    got = {r.archivo: (r.filas, r.repetidas, r.claves_nulas, r.claves_vistas, r.fechas_invalidas, r.numeros_invalidos) for r in out.collect()}
    assert got == {
        "consultas_202001_000.csv": (4, 1, 1, 1, 0, 1),
        "consultas_202002_000.csv": (2, 0, 0, 1, 0, 0),
        "consultas_202003_000.csv": (2, 0, 0, 0, 1, 0),
    }


def test_more_files_make_no_more_batches(spark, schema, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "LEAST_FILES", 1)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before, results = spark.conf.get(provider), []
    for copies in (1, 4):
        landing, work = tmp_path / f"landing{copies}", tmp_path / f"work{copies}"
        land(spark, str(landing), list(FILES))
        for i in range(1, copies):  # the same exports delivered again, as further files
            for name in FILES:
                again = landing / f"archivo={name}" / f"part-again{i}.parquet"
                again.write_bytes(next((landing / f"archivo={name}").glob("part-*.parquet")).read_bytes())
        out = jobs.stream_first_per_key(spark, str(landing), schema, "consultas", "id_consulta", str(work), None)
        results.append({(r.clave, r.archivo, r.fila): r.n_filas for r in out.collect()})
        assert len(list((work / "checkpoint/commits").glob("[0-9]*"))) == 3
        assert "RocksDB" in (work / "checkpoint/offsets/0").read_text()
    assert results[1] == {k: 4 * n for k, n in results[0].items()}
    assert spark.conf.get(provider) == before
