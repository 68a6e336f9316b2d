"""Published tables and typed CSV layers. All texts are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from curato.sources.layers import LayerStore

ODD_TEXTS = [None, "", " ", " padded\t", "NA", "null", "\\N", "\\", "\\\\x", '"', 'a "b", c', "two\nlines", "cr\r\nlf", "a\rb", "é漢🙂", ",", "#", "-"]


def test_a_stopped_run_leaves_the_old_table(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    with pytest.raises(KeyError):
        store.read("t")
    store.publish(spark.range(3).toDF("a"), "t")
    with pytest.raises(Exception, match="stop"):
        store.publish(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("a")), "t")
    assert LayerStore(spark, str(tmp_path / "store")).read("t").count() == 3
    store.publish(spark.range(7).toDF("b"), "t")
    assert store.read("t").columns == ["b"] and store.read("t").count() == 7
