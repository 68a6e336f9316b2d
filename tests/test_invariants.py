"""Invariants of the cleaned and final tables on the smallest scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curato.functions.numbers import numeric_key
from curato.operators.features import fit_one_hot
from curato.plans import cleaning
from curato.plans.hospital import PRIMARY_KEYS, HospitalRun


@pytest.fixture(scope="module")
def run(spark, data_root):
    return HospitalRun(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("name", sorted(PRIMARY_KEYS))
def test_clean_keys_are_unique_and_present(run, name):
    table = run.cleaned()[name].table
    key = PRIMARY_KEYS[name]
    got = table.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"), F.count_if(F.col(key).isNull()).alias("z")).first()
    assert got.z == 0 and got.n == got.d > 0


@pytest.mark.parametrize("child,fk,parent,pk", [("consultas", "id_paciente", "pacientes", "id_paciente"), ("examenes", "id_consulta", "consultas", "id_consulta"), ("medicamentos", "id_consulta", "consultas", "id_consulta")])
def test_no_orphans_remain(run, child, fk, parent, pk):
    c = run.cleaned()[child].table.select(numeric_key(fk).alias("k"))
    p = run.cleaned()[parent].table.select(numeric_key(pk).alias("k"))
    assert c.where(F.col("k").isNull()).count() == 0
    assert c.join(p, "k", "left_anti").count() == 0


def test_removals_cascade_and_audit_adds_up(run):
    for name in ("consultas", "examenes", "medicamentos"):
        before, after = run.cleaned()[name].orphans
        assert after == run.cleaned()[name].table.count() and before >= after
    steps = {(t, s, c): n for t, s, c, n in run.visits.audit}
    raw = run.raw["consultas"].count()
    removed = steps[("consultas", "pk_nula", "*")] + steps[("consultas", "duplicado", "*")] + steps[("consultas", "huerfano", "*")]
    assert raw - removed == run.visits.table.count()


def test_final_table_has_one_row_per_integrated_row(run):
    assert run.final.count() == run.integrated.count() == run.derived.count()


def test_one_hot_flags_sum_to_one(run):
    cats = fit_one_hot(run.derived)
    assert "grupo_etario" in cats
    for col, values in cats.items():
        total = sum((F.col(f"`{col}_{v}`").cast("int") for v in values), F.lit(0))
        sums = run.final.where(F.col(col).isNotNull()).select(total.alias("s")).distinct().collect()
        assert [r.s for r in sums] == [1]


def test_result_does_not_depend_on_partitioning(spark, data_root):
    data = f"{data_root}/sf0.001"
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(map(tuple, cleaning.clean_cost_by_specialty(spark, data).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
