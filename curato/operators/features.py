"""Feature engineering and encoding for the visit table.

Fitted parameters (means, deviations, category lists) are scalars or bounded
lists: they are collected once and applied as literal projections, so
scaling and encoding add no join and no shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.functions.dates import DEFAULT_AS_OF, age_years
from curato.functions.numbers import round_half_even
from curato.operators.relate import lookup_join
from curato.sources.storage import materialize

# Age bands, left-closed [lower, upper), then the label for anything else.
AGE_BANDS = [
    (0, 18, "Pediátrico"),
    (18, 35, "Joven"),
    (35, 60, "Adulto"),
    (60, 80, "Adulto mayor"),
    (80, 120, "Longevo"),
]
UNKNOWN = "Desconocido"
SCALED_COLUMNS = ["costo", "resultado_promedio", "costo_total", "edad", "costo_medicamentos"]
LABEL_COLUMNS = ["genero", "prevision"]
ONE_HOT_COLUMNS = ["especialidad", "grupo_etario"]


def add_age(df: DataFrame, birth: str = "fecha_nacimiento", out: str = "edad", as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age in years at ``as_of`` (1 decimal); null when the birth date is null or absent."""
    if birth not in df.columns:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, age_years(birth, as_of))


def bucketize(df: DataFrame, col: str = "edad", out: str = "grupo_etario", bands=AGE_BANDS, other: str = UNKNOWN) -> DataFrame:
    """Label left-closed bands; values outside every band and nulls get ``other``."""
    expr = None
    for lo, hi, label in bands:
        cond = (F.col(col) >= lo) & (F.col(col) < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return df.withColumn(out, expr.otherwise(other))


def sum_columns(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """``out`` = a + b with nulls as 0."""
    return df.withColumn(out, F.coalesce(F.col(a), F.lit(0.0)) + F.coalesce(F.col(b), F.lit(0.0)))


def threshold_flag(df: DataFrame, col: str, out: str, limit: float = 200.0) -> DataFrame:
    """1 when ``col`` is above ``limit``, else 0; null gives 0."""
    return df.withColumn(out, (F.coalesce(F.col(col), F.lit(0.0)) > F.lit(limit)).cast("int"))


def date_parts(df: DataFrame, col: str = "fecha", year_out: str = "año_consulta", month_out: str = "mes_consulta") -> DataFrame:
    return df.withColumns({year_out: F.year(col), month_out: F.month(col)})


def derive_features(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF, result_limit: float = 200.0) -> DataFrame:
    """Age, age band, total cost, out-of-range flag and visit year and month."""
    out = add_age(df, as_of=as_of)
    out = bucketize(out)
    out = sum_columns(out, "costo", "costo_medicamentos", "costo_total")
    out = threshold_flag(out, "resultado_promedio", "resultado_fuera_rango", result_limit)
    return date_parts(out)


@dataclass
class ScaleParams:
    column: str
    mean: float
    std: float


def fit_standard_scaler(df: DataFrame, cols: list[str] = SCALED_COLUMNS) -> dict[str, ScaleParams]:
    """Mean and population deviation of each column with nulls counted as 0.
    Columns absent or null in every row are left out."""
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return {}
    aggs = []
    for c in cols:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.count(c), F.avg(x), F.stddev_pop(x)]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        if row[3 * i]:
            out[c] = ScaleParams(c, row[3 * i + 1], row[3 * i + 2])
    return out


SCALE_SCHEMA = "columna string, media double, desviacion double"


def save_scale_params(spark, params: dict[str, ScaleParams], path: str) -> None:
    """Store fitted scaling parameters as a small table, one row per column."""
    rows = [(p.column, p.mean, p.std) for p in params.values()]
    spark.createDataFrame(rows, SCALE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)


def load_scale_params(spark, path: str) -> dict[str, ScaleParams]:
    """Read stored scaling parameters (a handful of rows) back for scoring."""
    return {r.columna: ScaleParams(r.columna, r.media, r.desviacion) for r in spark.read.parquet(path).collect()}


def scaled_columns(params: dict[str, ScaleParams], suffix: str = "_scaled", digits: int = 4) -> dict:
    """Expressions ``(x - mean) / std`` (0 when std is 0), rounded half to even."""
    out = {}
    for c, p in params.items():
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        z = F.lit(0.0) if not p.std else (x - F.lit(p.mean)) / F.lit(p.std)
        out[f"{c}{suffix}"] = round_half_even(z, digits)
    return out


def apply_standard_scaler(df: DataFrame, params: dict[str, ScaleParams], suffix: str = "_scaled") -> DataFrame:
    return df.withColumns(scaled_columns(params, suffix))


#: Columns with at most this many values are coded by a literal list, others by a table of codes; the codes are the same.
LISTED_LABELS = 1_000


def number_sorted(values: DataFrame, column: str, out: str = "code") -> DataFrame:
    """Distinct values with their 0-based place in sorted order.

    Values are sorted by range over all tasks; a value's place is its row number
    within its task plus the rows of the tasks before.
    """
    place = F.monotonically_increasing_id()  # the task's number in the upper bits, the row's in the lower 33
    ordered = values.select(column).distinct().repartitionByRange(column).sortWithinPartitions(column)
    ordered = materialize(ordered.withColumn("_place", place), "sorted-values").withColumn("_task", F.shiftright("_place", 33))
    sizes = ordered.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    code = F.col("_before") + F.col("_place").bitwiseAND(F.lit(2**33 - 1))
    return ordered.join(F.broadcast(offsets), "_task").select(column, code.alias(out))


def fit_label_codes(df: DataFrame, cols: list[str] = LABEL_COLUMNS, missing: str = UNKNOWN, listed: int = LISTED_LABELS) -> dict[str, list[str] | DataFrame]:
    """Sorted distinct values (code point order) per column, nulls read as
    ``missing``: a list, or a table (value, code) if there are more than ``listed``."""
    out = {}
    for c in [c for c in cols if c in df.columns]:
        values = df.select(F.coalesce(F.col(c), F.lit(missing)).alias("value"))
        got = sorted(r.value for r in values.distinct().limit(listed + 1).collect())
        out[c] = got if len(got) <= listed else materialize(number_sorted(values, "value"), "label-codes")
    return out


def apply_label_codes(df: DataFrame, codes: dict[str, list[str] | DataFrame], missing: str = UNKNOWN, suffix: str = "_encoded") -> DataFrame:
    """``<c>_encoded``: the value's 0-based position among the fitted values."""
    for c, values in codes.items():
        value = F.coalesce(F.col(c), F.lit(missing))
        if isinstance(values, DataFrame):
            table = values.select(F.col("value").alias("_label"), F.col("code").alias(f"{c}{suffix}"))
            df = lookup_join(df.withColumn("_label", value), table, "_label").drop("_label")
        else:
            lookup = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i).cast("long"))])
            df = df.withColumn(f"{c}{suffix}", lookup[value])
    return df


def fit_one_hot(df: DataFrame, cols: list[str] = ONE_HOT_COLUMNS, max_values: int = 15) -> dict[str, list[str]]:
    """Sorted non-null values of each column with at most ``max_values`` of them."""
    out = {}
    for c in [c for c in cols if c in df.columns]:
        got = [r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().limit(max_values + 1).collect()]
        if len(got) <= max_values:
            out[c] = sorted(got)
    return out


def apply_one_hot(df: DataFrame, cats: dict[str, list[str]]) -> DataFrame:
    """One boolean ``<c>_<value>`` per fitted value; the source column stays."""
    cols = {}
    for c, values in cats.items():
        for v in values:
            cols[f"{c}_{v}"] = F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    return df.withColumns(cols)


def entity_metrics(
    df: DataFrame,
    key: str = "id_paciente",
    value: str = "costo_total",
    count_col: str = "id_consulta",
    names: tuple[str, str, str] = ("gasto_total_paciente", "n_consultas_paciente", "costo_promedio_consulta"),
    **join_opts,
) -> DataFrame:
    """Per-key sum, non-null count and mean (2 decimals) attached to every row.

    Aggregated with a grouped aggregate (partial on the map side) and joined
    back, not with a window: a window would sort a hot key's rows in one task.
    Rows with a null key get nulls.
    """
    total, count, mean = names
    per_key = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.sum(value).alias(total),
            F.count(count_col).alias(count),
            round_half_even(F.avg(value), 2).alias(mean),
        )
    )
    return lookup_join(df, per_key, key, "left", **join_opts)
