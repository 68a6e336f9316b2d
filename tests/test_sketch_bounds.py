"""Sketch-based jobs stay within their stated error bounds."""

from __future__ import annotations

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F

from curato.functions.text import normalize_category
from curato.plans import exploration, sketches
from curato.plans.cleaning import deduped_numbers
from curato.plans.hospital import NUMERIC_COLUMNS

TABLES = ["consultas", "examenes", "medicamentos"]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def columns(spark, data_dir):
    out = {}
    for t in TABLES:
        nums = deduped_numbers(spark, data_dir, t)
        for c in NUMERIC_COLUMNS[t]:
            out[(t, c)] = sorted(r[0] for r in nums.select(c).where(F.col(c).isNotNull()).collect())
    return out


def rank_ok(values, got, q, slack):
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
    target = q * len(values)
    return got in values and lo - slack <= target <= hi + slack + 1


def test_exact_quartiles(spark, data_dir, columns):
    for r in sketches.exact_quartiles(spark, data_dir).collect():
        vals = columns[(r.tabla, r.columna)]
        assert r.n == len(vals) and r.rondas > 0
        assert [r.q1, r.mediana, r.q3] == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])), rel=1e-12)


def test_exact_quartiles_bracket_path(spark, data_dir, columns):
    for r in sketches.exact_quartiles(spark, data_dir, max_exact=50).collect():
        vals = columns[(r.tabla, r.columna)]
        assert [r.q1, r.mediana, r.q3] == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])), rel=1e-12)
        assert r.rondas > 2


def test_approx_quartiles_rank_error(spark, data_dir, columns):
    for r in sketches.approx_quartiles(spark, data_dir).collect():
        vals = columns[(r.tabla, r.columna)]
        assert r.n == len(vals)
        for q, got in zip([0.25, 0.5, 0.75], [r.q1, r.mediana, r.q3]):
            assert rank_ok(vals, got, q, 0.01 * len(vals)), (r.tabla, r.columna, q)


def test_approx_median_fill(spark, data_dir, columns):
    exact = {(r.tabla, r.columna): r for r in sketches.approx_median_impute(spark, data_dir).collect()}
    for (t, c), vals in columns.items():
        r = exact[(t, c)]
        assert r.n == len(vals)
        assert rank_ok(vals, r.relleno, 0.5, 0.01 * len(vals))


def test_approx_distinct_within_five_percent(spark, data_dir):
    exact = {(r.tabla, r.columna): r for r in exploration.category_profile(spark, data_dir).collect()}
    for r in sketches.approx_distinct_profile(spark, data_dir).collect():
        e = exact[(r.tabla, r.columna)]
        for got, want in ((r.distintos_crudo, e.distintos_crudo), (r.distintos_normalizados, e.distintos_normalizados)):
            assert got == want if want <= 100 else abs(got - want) <= 0.05 * want


def test_few_values_in_many_spellings_are_counted_exactly(spark, data_dir, monkeypatch):
    patients = {"pacientes": sketches.read_raw_tables(spark, data_dir)["pacientes"]}
    monkeypatch.setattr(sketches, "read_raw_tables", lambda *_: patients)
    monkeypatch.setattr(sketches, "EXACT_DISTINCT_BELOW", 40)
    got = {r.columna: r for r in sketches.approx_distinct_profile(spark, data_dir).collect()}
    exact = patients["pacientes"].select(F.count_distinct("comuna"), F.count_distinct(normalize_category("comuna"))).first()
    assert exact[0] > 100 > exact[1] == got["comuna"].distintos_normalizados


def test_repeated_values_are_normalised_once(spark, data_dir, monkeypatch):
    patients = {"pacientes": sketches.read_raw_tables(spark, data_dir)["pacientes"]}
    monkeypatch.setattr(sketches, "read_raw_tables", lambda *_: patients)
    normalised = []
    monkeypatch.setattr(sketches, "normalize_category", lambda c: normalised.append(c) or normalize_category(c))
    sketches.approx_distinct_profile(spark, data_dir)
    assert normalised == ["valor"]  # the distinct values, not the cells of every column


def test_approx_top_values_bounds(spark, data_dir):
    freq = exploration.value_frequencies(spark, data_dir)
    rows = {r.tabla: r.n for r in exploration.describe_schema(spark, data_dir).select("tabla", F.col("filas").alias("n")).distinct().collect()}
    exact = {}
    for r in freq.collect():
        exact.setdefault((r.tabla, r.columna), {})[r.valor] = r.conteo
    got = {}
    for r in sketches.approx_top_values(spark, data_dir).collect():
        got.setdefault((r.tabla, r.columna), {})[r.valor] = r.conteo
    for key, listed in got.items():
        m = rows[key[0]]
        truth = exact[key]
        tenth = sorted(truth.values(), reverse=True)[min(9, len(truth) - 1)]
        for v, n in listed.items():
            if v in truth:
                assert abs(n - truth[v]) <= 0.001 * m
                assert truth[v] >= tenth - 0.002 * m
        assert len(listed) == min(10, len(truth)) or len(truth) > 10
