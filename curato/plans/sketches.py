"""Quantiles, distinct counts and frequent values at scale, exact or within a
stated error, and cleaning statistics fitted on early loads and applied to
later ones.

Each function takes a session and a data folder holding the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curato.functions.text import normalize_category
from curato.operators.dedupe import dedupe_by_key
from curato.operators.impute import Fences, Fill, apply_fill_values, apply_iqr_fences, fit_fill_values, fit_iqr_fences
from curato.operators.profile import long_values
from curato.operators.quantiles import approx_quantiles, exact_quantiles
from curato.operators.standardize import standardize_numbers
from curato.plans.cleaning import deduped_numbers
from curato.plans.hospital import NUMERIC_COLUMNS, PRIMARY_KEYS
from curato.sources.raw import FILE_ORDER, data_columns, read_raw, read_raw_tables
from curato.sources.storage import materialize, output_dir

NUMERIC_TABLES = ["consultas", "examenes", "medicamentos"]
QUARTILES = [0.25, 0.5, 0.75]
SCHEMA_QUARTILES = "tabla string, columna string, n bigint, q1 double, mediana double, q3 double"
# Columns sketched at up to this many distinct values are recounted exactly.
EXACT_DISTINCT_BELOW = 100_000
LOAD_SPLIT = dt.datetime(2024, 1, 1)


def exact_quartiles(spark: SparkSession, data_dir: str, max_exact: int | None = None) -> DataFrame:
    """Exact quartiles of the numeric columns after keep-first de-duplication,
    found by narrowing rank brackets, with the passes each table needed."""
    rows = []
    opts = {} if max_exact is None else {"max_exact": max_exact}
    for name in NUMERIC_TABLES:
        nums = deduped_numbers(spark, data_dir, name)
        q = exact_quantiles(nums, NUMERIC_COLUMNS[name], QUARTILES, **opts)
        for c in NUMERIC_COLUMNS[name]:
            rows.append((name, c, q.counts[c], *q.values[c], q.rounds))
    return spark.createDataFrame(rows, SCHEMA_QUARTILES + ", rondas int")


def approx_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """One-pass quartile sketches (rank error at most n / accuracy) with exact counts."""
    rows = []
    for name in NUMERIC_TABLES:
        nums = deduped_numbers(spark, data_dir, name)
        q = approx_quantiles(nums, NUMERIC_COLUMNS[name], QUARTILES, accuracy=accuracy)
        for c in NUMERIC_COLUMNS[name]:
            rows.append((name, c, q.counts[c], *q.values[c]))
    return spark.createDataFrame(rows, SCHEMA_QUARTILES)


def approx_median_impute(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median fill values from a one-pass sketch, with exact fill and value counts."""
    rows = []
    for name in NUMERIC_TABLES:
        nums = deduped_numbers(spark, data_dir, name)
        cols = NUMERIC_COLUMNS[name]
        total = nums.count()
        q = approx_quantiles(nums, cols, [0.5], accuracy=accuracy)
        for c in cols:
            fill = q.values[c][0]
            rows.append((name, c, fill, total - q.counts[c] if fill is not None else 0, q.counts[c]))
    return spark.createDataFrame(rows, "tabla string, columna string, relleno double, imputados bigint, n bigint")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw and normalised values per raw text column within 5%.

    Raw values are sketched first, which needs no text rules (standard error 0.7%).
    Columns of at most ``EXACT_DISTINCT_BELOW`` values are grouped once, and both
    counts come from the distinct values. Only the other columns are normalised
    cell by cell; those with very many spellings of few values are then counted
    exactly too.
    """

    def sketched(df: DataFrame, values: dict[str, Column]) -> dict[str, int]:
        got = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(v, 14)) for v in values.values()]).first()
        return {c: n or 0 for c, n in zip(values, got, strict=True)}

    parts = []
    for name, raw in read_raw_tables(spark, data_dir).items():
        cols = data_columns(raw)
        found = sketched(raw, {c: F.col(c) for c in cols})
        few, many = [c for c in cols if found[c] <= EXACT_DISTINCT_BELOW], [c for c in cols if found[c] > EXACT_DISTINCT_BELOW]
        counts = {(c, 0): found[c] for c in many} | {(c, i): 0 for c in few for i in range(2)}
        if few:
            values = long_values(raw, few).where(F.col("valor").isNotNull()).distinct()
            for r in values.groupBy("columna").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(normalize_category("valor")).alias("m")).collect():
                counts[r.columna, 0], counts[r.columna, 1] = r.n, r.m
        if many:
            normal = sketched(raw, {c: normalize_category(c) for c in many})
            counts |= {(c, 1): n for c, n in normal.items()}
            respelled = [c for c in many if normal[c] <= EXACT_DISTINCT_BELOW]
            if respelled:
                values = long_values(raw, respelled).select("columna", normalize_category("valor").alias("valor")).where(F.col("valor").isNotNull()).distinct()
                counts |= {(r.columna, 1): r.n for r in values.groupBy("columna").agg(F.count(F.lit(1)).alias("n")).collect()}
        rows = [(name, c, counts[c, 0], counts[c, 1]) for c in cols]
        parts.append(spark.createDataFrame(rows, "tabla string, columna string, distintos_crudo bigint, distintos_normalizados bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_top_values(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most frequent normalised values per raw text column.

    Counts are pre-aggregated per (column, value) on the map side and the
    top-k window filter is planned as a per-partition group limit, so the
    counts are exact at the cost of one shuffle of distinct values."""
    parts = []
    for name, raw in read_raw_tables(spark, data_dir).items():
        long = long_values(raw, data_columns(raw)).where(F.col("valor").isNotNull())
        counts = long.groupBy("columna", normalize_category("valor").alias("valor")).agg(F.count(F.lit(1)).alias("conteo"))
        rank = F.row_number().over(Window.partitionBy("columna").orderBy(F.desc("conteo"), "valor"))
        parts.append(counts.withColumn("_r", rank).where(F.col("_r") <= top).select(F.lit(name).alias("tabla"), "columna", "valor", "conteo"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_cleaning_stats_apply_later(spark: SparkSession, data_dir: str, split: dt.datetime = LOAD_SPLIT) -> DataFrame:
    """Learn the visit-cost median and IQR fences from loads before ``split``,
    store them, and fill and repair the cost of later loads with the stored values."""
    needed = dict.fromkeys([PRIMARY_KEYS["consultas"], *FILE_ORDER, "costo", "cargado_en"])
    raw = read_raw(spark, data_dir, "consultas").select(*needed)
    kept = dedupe_by_key(raw, PRIMARY_KEYS["consultas"], FILE_ORDER)
    visits = materialize(standardize_numbers(kept, ["costo"]).select("archivo", "fila", "id_consulta", "costo", "cargado_en"), "visit_costs")
    boundary = F.lit(split.isoformat(" ")).cast("timestamp_ntz")  # load times have no zone
    train = visits.where(F.col("cargado_en") < boundary)
    q1, median, q3 = exact_quantiles(train, ["costo"], QUARTILES).values["costo"]
    lower = upper = None
    if q1 is not None:
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    path = output_dir(spark, "cleaning_stats") + "/stats.parquet"
    fitted = [("costo", median, q1, q3, lower, upper)]
    schema = "columna string, mediana double, q1 double, q3 double, inferior double, superior double"
    spark.createDataFrame(fitted, schema).coalesce(1).write.parquet(path)
    # Later loads are scored with the stored values, never refitted.
    stored = spark.read.parquet(path).first()
    scored = visits.where(F.col("cargado_en") >= boundary)
    filled = apply_fill_values(scored, {"costo": Fill("costo", stored.mediana, 0, 0)})
    if stored.q1 is not None:
        fences = Fences("costo", stored.q1, stored.mediana, stored.q3, stored.inferior, stored.superior)
        filled = apply_iqr_fences(filled, {"costo": fences})
    return filled.select("archivo", "fila", "id_consulta", "costo")
