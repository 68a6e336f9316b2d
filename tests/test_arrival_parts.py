"""Streams give the batch result however an export is cut into files. All rows are made up for the test."""

import datetime as dt

from curato.streaming.jobs import incremental_visit_upsert, stream_monthly_specialty_cost

COLUMNS = ["id_consulta", "id_paciente", "id_medico", "fecha", "especialidad", "diagnostico_principal", "diagnostico_secundario", "costo"]


def landed(spark, folder, parts):
    """One arriving file per part; a part is a list of (file line, key, cost)."""
    schema = ", ".join(f"{c} string" for c in COLUMNS) + ", archivo string, fila long, cargado_en timestamp_ntz"
    for i, part in enumerate(parts):
        rows = [(key, "1.0", None, "2024-03-05", "x", None, None, cost, "export.csv", line, dt.datetime(2024, 4, 1)) for line, key, cost in part]
        df = spark.createDataFrame(rows, schema)
        df.drop("archivo").coalesce(1).write.mode("append").parquet(f"{folder}/archivo=export.csv")
    return df.schema


def test_parts_of_one_export_in_separate_batches(spark, tmp_path):
    third, rest = [(2, "1.0", "10")], [(3, "2.0", "20"), (4, "1.0", "99"), (5, "3.0", "30")]
    schema = landed(spark, f"{tmp_path}/landing", [third, third + rest])
    got = incremental_visit_upsert(spark, f"{tmp_path}/landing", schema, f"{tmp_path}/upsert")
    assert {(r["id_consulta"], r["costo"]) for r in got.collect()} == {("1.0", 10.0), ("2.0", 20.0), ("3.0", 30.0)}
    month = stream_monthly_specialty_cost(spark, f"{tmp_path}/landing", schema, f"{tmp_path}/monthly").collect()
    assert [(r["n_consultas"], r["costo_suma"]) for r in month] == [(3, 60.0)]
