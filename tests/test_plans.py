"""Physical plans of the jobs keep the work in the JVM and distributed."""

from __future__ import annotations

import pytest

from curato.functions.numbers import numeric_key
from curato.operators.relate import attach_rollup, drop_orphans
from curato.plans import cleaning, exploration, hospital, sketches

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_values_are_cut_per_partition(spark, data_root):
    plan = physical_plan(sketches.approx_top_values(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_first_row_per_key_is_an_aggregate_not_a_window(spark, data_root):
    plan = physical_plan(cleaning.dedupe_by_key(spark, f"{data_root}/sf0.001"))
    assert "Window" not in plan and "min_by" in plan


def test_raw_reads_prune_columns(spark, data_root):
    plan = physical_plan(exploration.cost_by_specialty_raw(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<especialidad:string,costo:string>" in plan


def test_large_parents_and_rollups_are_merge_joined(spark):
    visits = spark.createDataFrame([("7.0", "1.0"), ("8.0", "2.0")], "id_consulta string, id_paciente string")
    patients = spark.createDataFrame([("1.0",)], "id_paciente string")
    exams = spark.createDataFrame([("3.0", "7.0", 10.0)], "id_examen string, id_consulta string, resultado double")
    # A known row count, not the size of the files, says that the parent is large.
    kept = drop_orphans(visits, "id_paciente", patients, "id_paciente", right_rows=10**8)
    keyed = kept.withColumn("id_consulta", numeric_key("id_consulta"))
    rolled = attach_rollup(keyed, hospital.exam_rollup(exams), "id_consulta", ["resultado_promedio", "n_examenes"])
    assert [(r["id_consulta"], r["n_examenes"]) for r in rolled.collect()] == [(7.0, 1)]
    assert physical_plan(rolled).count("SortMergeJoin") >= 2 and "Broadcast" not in physical_plan(rolled)
