"""Type hints are the same whether a column is judged by its distinct values or cell by cell, and key columns stay out of shuffles."""

import pytest

from curato.functions.dates import parse_date
from curato.operators import profile


@pytest.mark.parametrize("grouped", [-1, 10**6])
def test_hints_of_few_and_many_values(spark, monkeypatch, grouped):
    monkeypatch.setattr(profile, "GROUPED_VALUES", grouped)
    rows = [(str(i), f"{i}.5" if i % 20 else "x", f"2020-01-{i % 28 + 1}", " si" if i % 2 else "NO", None) for i in range(40)]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    got = {(r["columna"], r["sugerencia"]): (r["no_convertibles"], r["ejemplos"], r["distintos"]) for r in profile.suggest_types(table, "t").collect()}
    assert got == {
        ("a", "INT"): (0, [], None),
        ("b", "FLOAT"): (2, ["x"], None),
        ("c", "DATETIME"): (None, None, None),
        ("d", "CATEGORY"): (None, None, 2),
        ("d", "BOOLEAN"): (None, None, None),
    }


def test_large_columns_are_not_grouped(spark, monkeypatch):
    monkeypatch.setattr(profile, "GROUPED_VALUES", 10)
    grouped = []
    real = profile.long_values
    monkeypatch.setattr(profile, "long_values", lambda df, cols, *a: grouped.append(cols) or real(df, cols, *a))
    table = spark.range(5000).selectExpr("concat('k', id) AS key", "concat('v', id % 3) AS kind")
    assert [r["columna"] for r in profile.suggest_types(table, "t").collect()] == ["kind"]
    assert grouped[0] == ["kind"] and all("key" not in cols for cols in grouped)


def test_only_texts_with_separators_are_parsed_as_dates(spark):
    texts = ["2020-1-5", "5/1/2020", "2020-1", "5/1", "1234.0", "--", "//", "2020-13-1", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t").cast("string")).collect()]
    assert got == ["2020-01-05", "2020-01-05", *[None] * 7]
