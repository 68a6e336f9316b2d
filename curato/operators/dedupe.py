"""Null-key filtering and keep-first de-duplication.

"First" is decided by explicit order columns, never by partition layout.
Keep-first is a grouped ``min_by`` of the row keyed by its order columns:
the aggregate runs partially on the map side, so a key that
holds a third of all rows is reduced before the shuffle instead of being
sorted in one task, as a ``row_number`` window would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.sources.raw import quoted


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null."""
    if key not in df.columns:
        return df
    return df.where(F.col(key).isNotNull())


def keep_first(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the first in ``order``.

    Rows that tie on every order column must be identical, as replayed lines
    are. With ``count_as`` the group size is added under that name.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    aggs = [F.min_by(packed, F.struct(*[F.col(c) for c in order])).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(c) if c in keys else F.col("_first").getField(c).alias(c) for c in df.columns]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)


def drop_exact_duplicates(df: DataFrame, compare: list[str], order: list[str]) -> DataFrame:
    """Keep the first of each group of rows equal in ``compare`` (nulls equal)."""
    return keep_first(df, compare, order)


def dedupe_by_key(df: DataFrame, key: str, order: list[str], count_as: str | None = None) -> DataFrame:
    """Drop null keys, then keep the first row per key text in ``order``.

    Falls back to exact de-duplication over all non-order columns when the key
    column is absent.
    """
    if key not in df.columns:
        return drop_exact_duplicates(df, [c for c in df.columns if c not in order], order)
    return keep_first(drop_null_keys(df, key), [key], order, count_as)


def row_fingerprint(df: DataFrame, cols: list[str]) -> list[Column]:
    """Two 64-bit hashes that only equal rows share, nulls being equal.

    Grouping by them instead of the columns keeps wide rows out of the shuffle.
    Among a trillion different rows the chance of a wrong match is below 10^-14.
    """
    types = dict(df.dtypes)
    # hashing skips nulls, so where they are is hashed as well; adding 0 makes -0 the same as 0
    values = [F.col(quoted(c)) + 0.0 if types[c] in ("double", "float") else F.col(quoted(c)) for c in cols]
    parts = [F.array(*(value.isNull() for value in values)), *values]
    return [F.xxhash64(*parts).alias("_hash_a"), F.xxhash64(F.lit("b"), *parts).alias("_hash_b")]
