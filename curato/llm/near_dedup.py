"""Near-duplicate documents by similarity sketches, banding and exact verification.

1. Every document gets a sketch of its word shingles: rounds of hashed bin
   placement, where a bin keeps the lowest value of the first round that
   reaches it. Later rounds only fill bins still empty, and the last rounds
   give every bin a value, so short texts have full sketches too.
2. Documents with equal shingle sets are one class from here on.
3. Classes that agree in a whole band of their sketch share a bucket, whose
   pivot is the member that sits in the largest buckets: the one closest to all
   others. Each class is compared, on full sets, with the best pivot it meets, so
   a group of n members costs n comparisons, not n squared.
4. Shingles that only one class holds bound what the class can share with any
   other. Of what the pivots leave apart, the few pairs of a bucket that could
   still be similar under these bounds, and whose sketches don't make it
   unlikely, are compared too. The sketches lose about 5 in 100,000 of such pairs
   right at the threshold, by the binomial distribution, and fewer above it.
5. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from curato.llm.batches import small_batches
from curato.llm.components import connected_components
from curato.llm.shingles import chain, mix, shingle_set
from curato.sources.raw import quoted
from curato.sources.storage import materialize

BANDS = 36
BAND_WIDTH = 7
COORDINATES = BANDS * BAND_WIDTH
FILTER_BUCKETS = 2**18
MARK_WORDS = -(-COORDINATES // 64)
_EMPTY = np.uint64(2**64 - 1)
_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))


def sketch(elements: np.ndarray) -> np.ndarray:
    """Similarity sketch of a non-empty set; two sketches agree in about as many coordinates as the sets are similar."""
    out = np.full(COORDINATES, _EMPTY)
    start = 0
    while start < 2 * COORDINATES and (out == _EMPTY).any():
        stop = min(2 * COORDINATES, start + max(1, 4 * COORDINATES // len(elements)))
        rounds = np.arange(start, stop, dtype=np.uint64)
        hashed = mix(elements[:, None] ^ _SEEDS[start:stop])
        placed = (hashed >> np.uint64(32)) % np.uint64(COORDINATES)
        bins = np.where(rounds < COORDINATES, placed, rounds % np.uint64(COORDINATES))
        np.minimum.at(out, bins.ravel().astype(np.int64), ((rounds << np.uint64(54)) | (hashed >> np.uint64(10))).ravel())
        start = stop
    return out


def _bands(coordinates: np.ndarray) -> np.ndarray:
    return chain([np.arange(BANDS, dtype=np.uint64), *coordinates.reshape(BANDS, BAND_WIDTH).T]).view(np.int64)


def _marks(coordinates: np.ndarray) -> np.ndarray:
    """The four lowest bits of every coordinate: ``MARK_WORDS`` words for the first bit, then for the others."""
    bits = np.zeros((4, 64 * MARK_WORDS), np.uint8)
    for i in range(4):
        bits[i, :COORDINATES] = (coordinates >> np.uint64(i)).astype(np.uint8) & 1
    return np.packbits(bits).view(np.int64)


def _look_alike(percent: int) -> Column:
    """Whether the marks differ in no more coordinates than those of similar sets do, four standard deviations allowed."""
    differ = []
    for word in range(MARK_WORDS):
        bits = [F.col("marks_a")[i * MARK_WORDS + word].bitwiseXOR(F.col("marks_b")[i * MARK_WORDS + word]) for i in range(4)]
        differ.append(F.bit_count(reduce(Column.bitwiseOR, bits)))
    chance = (1 - percent / 100) * 15 / 16
    return reduce(Column.__add__, differ) <= math.ceil(COORDINATES * chance + 4 * math.sqrt(COORDINATES * chance * (1 - chance)))


def _sketches(batches: Iterator[pa.RecordBatch], words_each: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sizes, keys, bands, marks = [], [], [], []
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            elements = shingle_set(text.as_py(), words_each)
            linked = name is not None and len(elements) > 0
            sizes.append(len(elements))
            keys.append(_set_key(elements) if linked else None)
            coordinates = sketch(elements) if linked else None
            bands.append(_bands(coordinates) if linked else None)
            marks.append(_marks(coordinates) if linked else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "bands", "marks"])


def _set_key(elements: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(elements.tobytes()) if len(elements) else None


def _sets(batches: Iterator[pa.RecordBatch], words_each: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [shingle_set(text.as_py(), words_each) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([pa.array(map(_set_key, sets), pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_key", "shingles"])


def _keyed(batches: Iterator[pa.RecordBatch], words_each: int) -> Iterator[pa.RecordBatch]:
    """Rows with their text in column ``text`` and its ``set_key`` added."""
    for batch in small_batches(batches):
        keys = [_set_key(shingle_set(text.as_py(), words_each)) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(keys, pa.binary())], ["row", "set_key"])


def _similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(left, "a").join(right, "b").where(_similar(shared, F.size("set_a"), F.size("set_b"), percent)).select("a", "b")


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Each class with the farthest-reaching pivot of its buckets."""
    reach = members.groupBy("node").agg(F.sum("n_members").alias("reach"))
    pivots = members.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node")).alias("pivot"))
    met = members.select("bucket", F.col("node").alias("a")).join(pivots, "bucket").where(F.col("a") != F.col("pivot.node"))
    return met.groupBy("a").agg(F.max("pivot")["node"].alias("b"))


def _open_pairs(members: DataFrame, classes: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket, in different groups so far, that no bound rules out.

    Two sets share at most what each of them doesn't hold alone. For a given
    size of one set, that limits the size of the other.
    """
    placed = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("group"))
    spread = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("bucket")
    placed = materialize(placed.join(spread, "bucket", "left_semi"), "unsettled")
    sets = sets.join(placed.select("node").distinct(), "node", "left_semi")
    sizes = sets.select("node", F.size("shingles").cast("long").alias("size"))
    alone = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    alone = alone.where("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    # shared >= percent * (size_a + size_b) / (100 + percent), so size_b <= most
    most = F.floor((100 + percent) * (F.col("size") - F.coalesce("alone", F.lit(0))) / percent) - F.col("size")
    bounds = sizes.join(alone, "node", "left").select("node", "size", most.alias("most")).where(100 * F.col("most") >= percent * F.col("size"))
    bounds = bounds.join(classes.select("node", "bands", "marks"), "node")
    rows = materialize(placed.join(bounds, "node"), "open")
    least = rows.groupBy("bucket").agg(F.min("size").alias("least"), F.max("most").alias("reach"))
    rows = rows.join(least, "bucket").where("most >= least and size <= reach").drop("least", "reach")
    a, b = (rows.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "group", "size", "most", "bands", "marks")]) for side in "ab")
    fits = F.expr("node_a < node_b and group_a <> group_b and size_b <= most_a and size_a <= most_b")
    once = F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("bucket")  # not again in the pair's other buckets
    return a.join(b, "bucket").where(fits & _look_alike(percent) & once).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _bucket(name: str) -> Column:
    return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BUCKETS)).alias("filter_bucket")


def _possibly(docs: DataFrame, ids: DataFrame, id_column: str, how: str) -> DataFrame:
    """Rows whose id may be among ``ids`` (left_semi) or surely isn't (left_anti), told without a shuffle.

    What is broadcast is at most ``FILTER_BUCKETS`` numbers, however many ids there are.
    """
    buckets = F.broadcast(ids.select(_bucket("id")).distinct())
    return docs.join(buckets, _bucket(id_column) == buckets["filter_bucket"], how)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_each: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    That is the one with the smallest id. Rows are told apart by id and shingles: of
    rows with equal ids, copies go and different texts stay, and of identical rows
    one stays. Documents without words or id are all kept. Only rows whose id
    has a copy somewhere are shuffled.
    """
    grouped = materialize(_group(docs, id_column, text_column, words_each, percent), "grouped")
    copies = grouped.where("set_key is not null and (id <> best.id or set_key <> best.set_key)").select("id")
    twins = grouped.where("n_rows > 1 and id = best.id and set_key = best.set_key").groupBy("id", "set_key").agg(F.count("*").alias("n")).where("n > 1").select("id")
    unsure = materialize(copies.union(twins).distinct(), "copies")
    kept = grouped.join(unsure, "id", "left_semi").where("id = best.id and set_key = best.set_key").select("id", "set_key").distinct()

    own_id = F.col(id_column).cast("long")
    maybe = _possibly(docs, unsure, id_column, "left_semi")
    sure = _possibly(docs, unsure, id_column, "left_anti").union(maybe.join(unsure, own_id == unsure["id"], "left_anti"))
    rows = maybe.join(unsure, own_id == unsure["id"], "left_semi").select(F.struct(*map(quoted, docs.columns)).alias("row"), F.col(text_column).alias("text"))
    rows = rows.mapInArrow(lambda batches: _keyed(batches, words_each), StructType([rows.schema["row"], StructField("set_key", BinaryType())]))
    rows = rows.withColumn("id", F.col("row")[id_column].cast("long"))
    best = rows.join(kept, ["id", "set_key"], "left_semi").dropDuplicates(["id", "set_key"])
    return sure.union(best.select("row").union(rows.where("set_key is null").select("row")).select("row.*"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_each: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` per cent in common.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id of its group) and ``kept`` (whether it is that document). Texts
    that are null or have no word stand alone. Rows with a null id have a null
    component and are kept. Rows with one id are grouped each by its own text.
    Other columns are ignored, whatever their names.
    """
    component = F.coalesce("best.id", "id")
    out = _group(docs, id_column, text_column, words_each, percent)
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _group(docs: DataFrame, id_column: str, text_column: str, words_each: int, percent: int) -> DataFrame:
    """Each row's id, n_shingles and set_key, the number of rows with that set, and id and set_key of the ``best`` row of its group."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = materialize(texts.mapInArrow(lambda rows: _sketches(rows, words_each), "id long, n_shingles long, set_key binary, bands array<long>, marks array<long>"), "sketches")
    classes = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("id"), F.count("*").alias("n_rows"), F.min_by("bands", "id").alias("bands"), F.min_by("marks", "id").alias("marks"))
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "classes")  # written once, so these numbers stay

    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n_members")).where("n_members > 1")
    members = materialize(buckets.join(shared, "bucket"), "members")
    candidates = materialize(classes.select("id", "set_key", "node").join(members.select("node").distinct(), "node", "left_semi"), "candidates")
    found = _possibly(texts, candidates, "id", "left_semi").join(candidates, "id", "left_semi").mapInArrow(lambda rows: _sets(rows, words_each), "set_key binary, shingles array<long>")
    sets = materialize(found.dropDuplicates(["set_key"]).join(candidates.select("set_key", "node"), "set_key").select("node", "shingles"), "sets")

    links = materialize(_confirm(_pivot_pairs(members), sets, percent), "links")
    open_pairs = _open_pairs(members, classes, sets, connected_components(links), percent)
    groups = materialize(connected_components(links.union(_confirm(open_pairs, sets, percent))), "groups")

    own = F.struct("id", "set_key")
    linked = classes.select("node", own.alias("own")).join(groups, "node")
    best = linked.groupBy("component").agg(F.min("own").alias("best"))
    best = linked.join(best, "component").select("node", "best")
    named = classes.select("set_key", "n_rows", "node", own.alias("own")).join(best, "node", "left").select("set_key", "n_rows", F.coalesce("best", "own").alias("best"))
    return sketches.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
