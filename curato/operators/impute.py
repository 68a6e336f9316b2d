"""Missing-value imputation and IQR outlier repair.

Statistics are fitted once (scalars that reach the driver) and applied as a
projection with literals, so applying them costs no join and no second
shuffle. Fitting and applying are separate so the same parameters can be
stored and applied to later loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.operators.quantiles import exact_quantiles


@dataclass
class Fill:
    """Fill value of one column, with its non-null count and nulls to fill."""

    column: str
    value: float | None
    n: int
    nulls: int


@dataclass
class Fences:
    """IQR fences of one column; values strictly outside become ``median``."""

    column: str
    q1: float | None
    median: float | None
    q3: float | None
    lower: float | None
    upper: float | None


def fit_fill_values(
    df: DataFrame,
    cols: list[str],
    strategy: str = "median",
    known: tuple[int, dict[str, int]] | None = None,
    **quantile_opts,
) -> dict[str, Fill]:
    """Fill values per column: exact median for 'median', the mean for any other strategy.

    ``known`` = (rows, non-null count per column), when already observed,
    saves the counting pass.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return {}
    if known is None or strategy != "median":
        got = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)],
            *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
        ).first()
        known = (got["_rows"], {c: got[f"_n{i}"] for i, c in enumerate(cols)})
        means = {c: got[f"_m{i}"] for i, c in enumerate(cols)}
    rows, counts = known
    if strategy == "median":
        med = exact_quantiles(df, cols, [0.5], known_counts=counts, **quantile_opts).values
        centre = {c: med[c][0] for c in cols}
    else:
        centre = means
    return {c: Fill(c, centre[c], counts[c], rows - counts[c]) for c in cols}


def apply_fill_values(df: DataFrame, fills: dict[str, Fill]) -> DataFrame:
    """Replace nulls by each column's fill value; an all-null column stays null."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(f.value).cast("double")) for c, f in fills.items() if f.value is not None}
    )


def impute_numeric(df: DataFrame, cols: list[str], strategy: str = "median") -> DataFrame:
    """Fill numeric nulls with each column's exact median (or mean)."""
    return apply_fill_values(df, fit_fill_values(df, cols, strategy))


def impute_constant(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Fill nulls with a per-column constant; empty strings stay."""
    present = {c: v for c, v in labels.items() if c in df.columns}
    return df.fillna(present) if present else df


def fit_iqr_fences(
    df: DataFrame, columns: dict[str, Column] | list[str], k: float = 1.5, **quantile_opts
) -> dict[str, Fences]:
    """Q1, median and Q3 by linear interpolation, and fences Q1 - k IQR, Q3 + k IQR."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75], **quantile_opts).values
    out = {}
    for c, (q1, med, q3) in q.items():
        if q1 is None:
            out[c] = Fences(c, None, None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = Fences(c, q1, med, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def outside_fences(c: Column, f: Fences) -> Column:
    return (c < F.lit(f.lower)) | (c > F.lit(f.upper))


def apply_iqr_fences(df: DataFrame, fences: dict[str, Fences]) -> DataFrame:
    """Values strictly outside the fences become the median; nulls stay."""
    return df.withColumns(
        {
            c: F.when(outside_fences(F.col(c), f), F.lit(f.median)).otherwise(F.col(c))
            for c, f in fences.items()
            if f.median is not None
        }
    )


def replace_outliers_iqr(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """One pass of IQR repair; the median includes the outliers."""
    cols = [c for c in cols if c in df.columns]
    return apply_iqr_fences(df, fit_iqr_fences(df, cols, k)) if cols else df
