"""Near-duplicate embeddings by int8 tile products with exact error bounds.

Vectors are scaled to length 1 and rounded to int8 with one scale each. What
rounding loses is measured per vector, which bounds the error of any product of
two rounded vectors. Tiles of rounded products, exact in integers, thus rule out
nearly all pairs; only pairs that could reach the threshold are computed again
in double precision.

Equal vectors are one class with a weight, so copies are never paired. Classes
are dealt into blocks of bounded size, and a task multiplies two blocks. Of the
links in a tile it returns one count per vector and a spanning forest, never
the pairs. The work is that of comparing all classes with all others; it spreads
over tasks of equal size, whatever the clusters in the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.components import connected_components
from curato.sources.storage import materialize

BLOCK_ROWS = 4096
STRIP_ROWS = 512
#: Covers the rounding of double precision in the bounds themselves.
SLACK = 1e-9


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 rows, the scale of each, and the length of what rounding lost of each."""
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None]).astype(np.int8)
    return rounded, scale, np.linalg.norm(unit - rounded * scale[:, None], axis=1)


def links_between(left: np.ndarray, right: np.ndarray, threshold: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs of unit vectors with a product of at least ``threshold``, strip by strip."""
    (a, scale_a, lost_a), (b, scale_b, lost_b) = quantise(left), quantise(right)
    wide = b.T.astype(np.float32)
    out = []
    for at in range(0, len(left), STRIP_ROWS):
        strip = slice(at, at + STRIP_ROWS)
        # sums of int8 products are exact in float32 up to a thousand dimensions
        whole = sum((a[strip, k : k + 1000].astype(np.float32) @ wide[k : k + 1000]).astype(np.float64) for k in range(0, a.shape[1], 1000))
        product = whole * scale_a[strip, None] * scale_b
        # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|, and |u'| <= 1 + |u - u'|
        bound = lost_a[strip, None] + (1 + lost_a[strip, None]) * lost_b + SLACK
        i, j = np.nonzero(product + bound >= threshold)
        exact = np.concatenate([np.einsum("ij,ij->i", left[at + i[k : k + 100_000]], right[j[k : k + 100_000]]) for k in range(0, len(i), 100_000)] or [np.empty(0)])
        out.append((at + i[exact >= threshold], j[exact >= threshold]))
    return out


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _tile(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of one tile: per vector the weight it is linked to, and one ``parent`` that is linked to it in this tile."""
    low, high = rows["block"].min(), rows["block"].max()
    left, right = rows[rows["block"] == low], rows[rows["block"] == high]
    if rows["tile_b"].iloc[0] != rows["tile_a"].iloc[0] and low == high:
        return pd.DataFrame({"node": [], "weight": [], "parent": []})
    names_l, names_r = left["node"].to_numpy(), right["node"].to_numpy()
    weight_l, weight_r = left["copies"].to_numpy(), right["copies"].to_numpy()
    count_l, count_r = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
    edges = []
    for i, j in links_between(_unit(left["vector"]), _unit(right["vector"]), threshold):
        if low == high:
            i, j = i[i != j], j[i != j]
        np.add.at(count_l, i, weight_r[j])
        np.add.at(count_r, j, weight_l[i])
        edges.append(_forest(names_l[i], names_r[j]))
    a, b = (np.concatenate(x) for x in zip(*edges, strict=True))
    a, b = _forest(a, b)
    counts = [(names_l, count_l)] if low == high else [(names_l, count_l), (names_r, count_r)]
    parts = [pd.DataFrame({"node": n[c > 0], "weight": c[c > 0], "parent": n[c > 0]}) for n, c in counts]
    return pd.concat([*parts, pd.DataFrame({"node": a, "weight": 0, "parent": b})])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the smallest one of its part of the graph."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(names))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new[label]]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(names))
    return names[moved], names[label[moved]]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors of one length whose cosine is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether it is that row). Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, as do vectors of different
    lengths. Rows with a null id link with nothing, have a null component and
    are kept. Repeated ids count as rows of their own. Other columns are
    ignored, whatever their names.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.size("vector") > 0
    usable &= F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable &= F.col("id").isNotNull()
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0)))).withColumn("key", F.when(usable, F.sha2(F.to_binary(F.to_json("vector"), F.lit("utf-8")), 256)))
    rows = materialize(rows, "vectors")
    classes = rows.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min_by("vector", "id").alias("vector"))
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "classes")  # written once, so these numbers stay
    n_blocks = max(1, -(-classes.count() // BLOCK_ROWS))

    block = F.pmod(F.xxhash64("node"), F.lit(n_blocks))
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))
    dealt = classes.select("node", "copies", "vector", F.size("vector").alias("width"), block.alias("block")).withColumn("partner", partner)
    dealt = dealt.withColumns({"tile_a": F.least("block", "partner"), "tile_b": F.greatest("block", "partner")}).drop("partner")
    found = dealt.groupBy("width", "tile_a", "tile_b").applyInPandas(lambda tile: _tile(tile, threshold), "node long, weight long, parent long")
    found = materialize(found, "links")
    weights = found.groupBy("node").agg(F.sum("weight").alias("weight"))
    groups = materialize(connected_components(found.where("node <> parent").select(F.col("node").alias("a"), F.col("parent").alias("b"))), "groups")
    smallest = groups.join(classes.select("node", "id"), "node").groupBy("component").agg(F.min("id").alias("smallest"))
    groups = groups.join(smallest, "component").select("node", "smallest")

    named = classes.drop("vector").join(weights, "node", "left").join(groups, "node", "left")
    named = named.select("key", (F.coalesce("weight", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "id").alias("component"))
    out = rows.select("id", "key").join(named, "key", "left")
    component = F.coalesce("component", "id")
    kept = F.coalesce(F.col("id") == component, F.lit(True))
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), kept.alias("kept"))
