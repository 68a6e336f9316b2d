"""Operators on small hand-built tables, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curato.functions.dates import age_years, parse_date
from curato.functions.numbers import first_number, money_number, plain_number, round_half_even
from curato.functions.text import normalize_category, normalize_keep_acronyms, null_tokens, scrub_controls, strip
from curato.operators import features as feat
from curato.operators.dedupe import dedupe_by_key, drop_exact_duplicates, keep_first
from curato.operators.impute import fit_fill_values, fit_iqr_fences, apply_iqr_fences
from curato.operators.quantiles import approx_quantiles, exact_quantiles
from curato.operators.profile import table_profile
from curato.operators.relate import drop_orphans, lookup_join, orphan_report, table_bytes
from curato.operators.standardize import split_quantity_unit, split_range

ORDER = ["cargado_en", "archivo", "fila"]


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"s {dtype}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_null_tokens_and_strip(spark):
    df = one_col(spark, ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "", " ", "na", "x"])
    got = col_values(df, null_tokens("s"))
    assert got[:11] == [None] * 11
    assert got[11:] == [" ", "na", "x"]
    assert col_values(one_col(spark, ["\t a  ", None]), strip("s")) == ["a", None]


def test_dates(spark):
    df = one_col(spark, ["1940-03-05", "05/03/1940", "31/02/2020", "05-03-1940", "2021-13-05", " 2021-01-05", "2022/07/14", "2021-1-5", None])
    assert col_values(df, parse_date("s")) == [dt.date(1940, 3, 5), dt.date(1940, 3, 5), None, None, None, None, None, dt.date(2021, 1, 5), None]


def test_title_case_and_acronyms(spark):
    df = one_col(spark, [" LOSARTÁN ", "o'higgins", None, "", "villa d'arco", "o2-x", "4-NOT SPECIFIED", "ñuñoa  centro"])
    assert col_values(df, normalize_category("s")) == ["Losartán", "O'Higgins", None, "", "Villa D'Arco", "O2-X", "4-Not Specified", "Ñuñoa  Centro"]
    df = one_col(spark, ["tac", " Pcr ", "tac cerebral", "PCR ULTRASENSIBLE", None])
    assert col_values(df, normalize_keep_acronyms("s")) == ["TAC", "PCR", "Tac Cerebral", "Pcr Ultrasensible", None]


def test_title_case_is_idempotent_and_case_blind(spark):
    # Made-up category texts for the test.
    values = ["d'arco  sur", "MEDICINA general", "x1y", "ab-cd/ef", "ÉLAN vital"]
    df = one_col(spark, values + [v.upper() for v in values] + [v.lower() for v in values])
    once = df.select(normalize_category("s").alias("s"))
    twice = once.select(normalize_category("s").alias("s"))
    assert sorted(col_values(once, "s")) == sorted(col_values(twice, "s"))
    got = col_values(once, "s")
    n = len(values)
    assert got[:n] == got[n : 2 * n] == got[2 * n :]


def test_money_and_numbers(spark):
    df = one_col(spark, ["$10.0", "~5", "7.5 APROX", "-3", "1,000", "1d", "0x1p3", "inf", "positivo", "216901.0 Aprox", None])
    assert col_values(df, money_number("s")) == [10.0, 5.0, 7.5, -3.0, None, None, None, None, None, 216901.0, None]
    df = one_col(spark, ["-3.5 x", "abc", "$1,000", None])
    assert col_values(df, first_number("s")) == [3.5, None, 1.0, None]
    assert col_values(one_col(spark, [" 12 ", "1e3", "NaN", "."]), plain_number("s")) == [12.0, 1000.0, None, None]


def test_round_half_even(spark):
    df = one_col(spark, [0.125, 0.375, 2.5, -0.001, None], "double")
    assert col_values(df, round_half_even("s", 2)) == [0.12, 0.38, 2.5, 0.0, None]
    assert col_values(one_col(spark, [2.5, 3.5], "double"), round_half_even("s", 0)) == [2.0, 4.0]


def test_scrub_controls(spark):
    df = one_col(spark, ["Asma\u0001", "a\tb\nc\rd", "x\u007fy\u0085z", "ñ ", None])
    assert col_values(df, scrub_controls("s")) == ["Asma", "a\tb\nc\rd", "xyz", "ñ ", None]


def test_dose_and_range(spark):
    df = spark.createDataFrame([("100mg",), ("2.5 ML",), ("1g",), ("5mcg",), ("1 comprimido",), (None,)], "dosis string")
    got = [(r.dosis_valor, r.dosis_unidad) for r in split_quantity_unit(df).collect()]
    assert got == [(100.0, "mg"), (2.5, "ml"), (1.0, "g"), (None, None), (None, None), (None, None)]
    df = spark.createDataFrame([("10-200",), ("0.5-1.2",), ("5",), ("-5-10",), ("<200",), (None,)], "valor_referencia string")
    got = [(r.val_ref_min, r.val_ref_max) for r in split_range(df).collect()]
    assert got == [(10.0, 200.0), (0.5, 1.2), (5.0, None), (None, 5.0), (None, None), (None, None)]


def raw_rows(spark, rows):
    t0 = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(k, v, f, n, t0 + dt.timedelta(days=d)) for k, v, f, n, d in rows],
        "id string, v string, archivo string, fila long, cargado_en timestamp_ntz",
    )


def test_keep_first_by_file_order_and_hot_key(spark):
    rows = [("1.0", "a", "f1", 2, 0), ("1.0", "b", "f1", 3, 0), ("1", "c", "f2", 2, 1), (None, "d", "f1", 4, 0)]
    rows += [("7.0", f"x{i}", "f3", 10 + i, 2) for i in range(500)]  # one hot key
    rows += [("7.0", "early", "f0", 99, -1)]  # loaded earlier than everything else
    out = {r.id: r.v for r in dedupe_by_key(raw_rows(spark, rows), "id", ORDER).collect()}
    assert out == {"1.0": "a", "1": "c", "7.0": "early"}
    counted = keep_first(raw_rows(spark, rows), ["id"], ORDER, count_as="n")
    assert {r.id: r.n for r in counted.collect()} == {"1.0": 2, "1": 1, "7.0": 501, None: 1}


def test_drop_exact_duplicates_keeps_earliest_copy(spark):
    rows = [("1", None, "f2", 5, 1), ("1", None, "f1", 9, 0), ("1", "x", "f1", 3, 0), ("1", None, "f1", 9, 0)]
    out = drop_exact_duplicates(raw_rows(spark, rows), ["id", "v"], ORDER)
    assert sorted(((r.v, r.archivo, r.fila) for r in out.collect()), key=str) == sorted([(None, "f1", 9), ("x", "f1", 3)], key=str)


def brute_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p)) if values else None


@pytest.mark.parametrize("max_exact", [5, 40, 1_000_000])
def test_exact_quantiles_match_numpy_on_every_path(spark, max_exact):
    rng = random.Random(7)
    a = [rng.gauss(0, 1) for _ in range(900)] + [1e6, -1e6]
    b = [float(rng.randint(0, 3)) for _ in range(600)]  # heavy ties
    c = [42.0] * 50  # constant
    rows = [(a[i] if i < len(a) else None, b[i] if i < len(b) else None, c[i] if i < len(c) else None, None) for i in range(len(a))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    q = exact_quantiles(df, ["a", "b", "c", "d"], probs, max_exact=max_exact, accuracy=100)
    for col, vals in (("a", a), ("b", b), ("c", c), ("d", [])):
        for p, got in zip(probs, q.values[col]):
            want = brute_quantile(vals, p)
            assert (got is None and want is None) or got == pytest.approx(want, rel=1e-12, abs=1e-12), (col, p)
    assert q.counts == {"a": 902, "b": 600, "c": 50, "d": 0}
    if max_exact == 5:
        assert q.rounds > 2


def test_approx_quantiles_rank_error(spark):
    rng = random.Random(3)
    vals = [rng.random() for _ in range(5000)]
    df = one_col(spark, vals, "double")
    q = approx_quantiles(df, ["s"], [0.25, 0.5, 0.75], accuracy=1000)
    ordered = sorted(vals)
    for p, got in zip([0.25, 0.5, 0.75], q.values["s"]):
        assert got in vals
        assert abs(ordered.index(got) - p * len(vals)) <= 0.01 * len(vals)


def test_median_fill_and_iqr_repair(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    fills = fit_fill_values(df, ["x"])
    assert fills["x"].value == 2.5 and fills["x"].nulls == 1 and fills["x"].n == 4
    assert fit_fill_values(df, ["x"], "mean")["x"].value == 4.0
    clean = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    fences = fit_iqr_fences(clean, ["x"])
    assert (fences["x"].lower, fences["x"].upper) == (-2.75, 9.25)
    assert col_values(apply_iqr_fences(clean, fences), "x") == [1.0, 2.0, 3.0, 2.5]


def test_orphans_compare_numbers(spark):
    child = spark.createDataFrame([("1",), ("2.0",), ("x",), (None,)], "fk string")
    parent = spark.createDataFrame([("1.0",)], "pk string")
    assert col_values(drop_orphans(child, "fk", parent, "pk"), "fk") == ["1"]
    rep = orphan_report(child, "fk", parent, "pk", "c.fk").first()
    assert (rep.fk_validas, rep.huerfanos, rep.pct_huerfanos, rep.ejemplos) == (2, 1, 50.0, [2.0])


def test_lookup_join_splits_hot_keys(spark):
    left = spark.createDataFrame([(1.0, i) for i in range(300)] + [(2.0, 1), (None, 2), (3.0, 3)], "k double, i long")
    right = spark.createDataFrame([(1.0, "a"), (2.0, "b")], "k double, v string")
    plain = left.join(right, "k", "left")
    split = lookup_join(left, right, "k", "left", broadcast_bytes=0)
    assert sorted(map(tuple, split.select("k", "i", "v").collect()), key=str) == sorted(map(tuple, plain.select("k", "i", "v").collect()), key=str)
    semi = lookup_join(left, right, "k", "left_semi", broadcast_bytes=0)
    assert semi.count() == 301


def test_a_salted_join_computes_its_left_side_once(spark):
    left = spark.range(1000).selectExpr("id % 3 AS k", "id AS i")
    joined = lookup_join(left, spark.createDataFrame([(1, "a")], "k long, v string"), "k", "left", broadcast_bytes=0)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 1000") == 1


@pytest.mark.parametrize("salts", [1, 16])
def test_a_large_right_side_never_goes_to_the_driver(spark, tmp_path, salts):
    # A column of repeats is tiny as a file, so Spark by itself would broadcast it.
    spark.range(100_000).selectExpr("id % 10 AS k").write.parquet(f"{tmp_path}/right")
    left, right = spark.range(10).withColumnRenamed("id", "k"), spark.read.parquet(f"{tmp_path}/right")
    joined = lookup_join(left, right, "k", "left_semi", broadcast_bytes=0, salts=salts)
    assert joined.count() == 10
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_whole_rows_in_a_column_count_by_their_length(spark):
    rows = spark.range(100).selectExpr("id", "struct(repeat('x', 1000) AS text, id AS number) AS row")
    assert table_bytes(rows) > 100_000 and table_bytes(rows, 100) > 100_000
    assert table_bytes(spark.range(100)) == table_bytes(spark.range(100), 100) == 1600


def test_duplicates_by_fingerprint(spark):
    rows = [(None, "a", 0.0), ("a", None, 0.0), ("a", None, -0.0), ("a", None, None), ("", "a", 0.0), ("a", None, 0.0)]
    got = table_profile(spark.createDataFrame(rows, "x string, `y.z` string, v double"), "t").first()
    assert (got["filas"], got["duplicados"], got["nulos_totales"]) == (6, 2, 6)


def test_features_edge_cases(spark):
    df = spark.createDataFrame([(17.9,), (18.0,), (80.0,), (120.0,), (-1.0,), (None,)], "edad double")
    assert col_values(feat.bucketize(df), "grupo_etario") == ["Pediátrico", "Joven", "Longevo", "Desconocido", "Desconocido", "Desconocido"]
    df = spark.createDataFrame([(200.0,), (200.1,), (None,)], "r double")
    assert col_values(feat.threshold_flag(df, "r", "f"), "f") == [0, 1, 0]
    df = spark.createDataFrame([(2.0,), (4.0,), (None,)], "costo double")
    params = feat.fit_standard_scaler(df, ["costo"])
    assert col_values(feat.apply_standard_scaler(df, params), "costo_scaled") == [0.0, 1.2247, -1.2247]
    df = spark.createDataFrame([("M",), ("F",), (None,)], "genero string")
    coded = feat.apply_label_codes(df, feat.fit_label_codes(df, ["genero"]))
    assert col_values(coded, "genero_encoded") == [2, 1, 0]
    many = spark.createDataFrame([(f"v{i:02d}",) for i in range(16)], "c string")
    assert feat.fit_one_hot(many, ["c"]) == {}
    assert len(feat.fit_one_hot(many.where("c < 'v15'"), ["c"])["c"]) == 15
    born = spark.createDataFrame([(dt.date(2000, 1, 1),)], "b date")
    assert col_values(born, age_years("b", dt.date(2025, 1, 1))) == [25.0]


def test_entity_metrics_with_null_and_hot_key(spark):
    rows = [(1.0, "a", 10.0)] * 250 + [(2.0, "b", 1.0), (2.0, None, 2.0), (None, "c", 5.0)]
    df = spark.createDataFrame(rows, "id_paciente double, id_consulta string, costo_total double")
    out = feat.entity_metrics(df, broadcast_bytes=0)
    got = {(r.id_paciente, r.gasto_total_paciente, r.n_consultas_paciente, r.costo_promedio_consulta) for r in out.collect()}
    assert got == {(1.0, 2500.0, 250, 10.0), (2.0, 3.0, 1, 1.5), (None, None, None, None)}
