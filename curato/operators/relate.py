"""Joins between related tables: orphan removal, lookups, rollups and audits.

Keys arrive as float-formatted text ('756.0', sometimes '756'), so related
keys are compared as numbers. Joins whose left side may hold very hot keys
(the placeholder patient holds a tenth of all visits) go through
``lookup_join``: a right side of few bytes is broadcast; otherwise both sides are
shuffled and the left rows of a hot key go to several tasks.

Larger joins ask for a merge join. Left to itself, Spark judges a table by its
compressed files and broadcasts millions of keys, which the driver must hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.functions.numbers import numeric_key, round_half_even
from curato.sources.raw import quoted

#: Right sides up to this size are broadcast.
BROADCAST_BYTES = 16_000_000
#: Tasks that share the left rows of one key.
SALTS = 16


def table_bytes(df: DataFrame, rows: int | None = None) -> int:
    """The size of a table's values; known at once from ``rows`` if it has only numbers, dates and flags.

    Texts and nested values, which may hold whole rows, count by their length as text.
    """
    texts = [c for c, kind in df.dtypes if kind in ("string", "binary") or "<" in kind]
    if texts or rows is None:
        got = df.agg(F.count(F.lit(1)), *(F.coalesce(F.sum(F.octet_length(F.col(quoted(c)).cast("string"))), F.lit(0)) for c in texts)).first()
        return got[0] * 16 * len(df.columns) + sum(got[1:])
    return rows * 16 * len(df.columns)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "left",
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
    salts: int = SALTS,
    right_rows: int | None = None,
) -> DataFrame:
    """Join ``left`` to ``right`` on column ``on`` without letting a hot left key
    land whole in one task. ``how`` is one of left, inner, left_semi, left_anti.

    The left side is computed once, however many keys are hot: its rows are spread
    over ``salts`` tasks a key, and the right side is repeated for each. With one
    salt nothing is repeated; adaptive execution then splits hot keys, unless the
    right side is already grouped by the key. ``right_rows`` is a known upper bound
    of the right side's rows."""
    if table_bytes(right, right_rows) <= broadcast_bytes:
        return left.join(F.broadcast(right), on, how)
    if salts == 1:
        return left.join(right.hint("merge"), on, how)
    spread = left.withColumn("_salt", F.pmod(F.xxhash64(*map(quoted, left.columns)), F.lit(salts)))
    repeated = right.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return spread.join(repeated.hint("merge"), [on, "_salt"], how).drop("_salt")


def parent_keys(parent: DataFrame, pk: str) -> DataFrame:
    """Distinct numeric parent keys as column ``_key``."""
    return parent.select(numeric_key(pk).alias("_key")).where(F.col("_key").isNotNull()).distinct()


def drop_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, **join_opts) -> DataFrame:
    """Keep child rows whose foreign key, read as a number, equals a parent key
    read the same way ('1' matches '1.0'). Null and unreadable keys are dropped."""
    keyed = child.withColumn("_key", numeric_key(fk))
    keys = parent.select(numeric_key(pk).alias("_key")).where(F.col("_key").isNotNull())
    return lookup_join(keyed, keys, "_key", "left_semi", **{"salts": 1, **join_opts}).drop("_key")


def orphan_report(
    child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str, examples: int = 8
) -> DataFrame:
    """Referential audit of one relation: readable foreign keys, orphans among
    them, their percentage and the smallest distinct orphan keys.

    Child keys are counted per distinct value before joining, so a hot key is
    one row in the join.
    """
    per_key = (
        child.select(numeric_key(fk).alias("_key"))
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    found = parent_keys(parent, pk).withColumn("_found", F.lit(True))
    flagged = per_key.join(found.hint("merge"), "_key", "left")
    summary = flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("fk_validas"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).alias("huerfanos"),
    ).withColumn("relacion", F.lit(relation))
    smallest = (
        flagged.where(F.col("_found").isNull())
        .select("_key")
        .orderBy("_key")
        .limit(examples)
        .agg(F.array_sort(F.collect_list("_key")).alias("ejemplos"))
        .withColumn("relacion", F.lit(relation))
    )
    pct = round_half_even(F.lit(100.0) * F.col("huerfanos") / F.greatest(F.col("fk_validas"), F.lit(1)), 1)
    return summary.join(smallest, "relacion").select(
        "relacion",
        F.col("fk_validas").cast("long"),
        F.col("huerfanos").cast("long"),
        pct.alias("pct_huerfanos"),
        F.coalesce(F.col("ejemplos"), F.array().cast("array<double>")).alias("ejemplos"),
    )


def attach_rollup(df: DataFrame, rollup: DataFrame, on: str, metrics: list[str]) -> DataFrame:
    """Left-join a per-key rollup; rows without children get 0 in every metric."""
    joined = df.join(rollup.hint("merge"), on, "left")
    return joined.withColumns({m: F.coalesce(F.col(m), F.lit(0).cast(rollup.schema[m].dataType)) for m in metrics})
