"""Mine hard negatives: for each anchor and positive, the best vectors of other labels within a window of scores.

A window reaches from a lower to an upper share of the positive's score. The
upper limits of an anchor's positives split all scores into disjoint slots, so a
vector belongs to one slot however many windows overlap there. Tasks keep the
best few vectors per slot and pass on nothing else. Read from the highest score
down, what the slots keep answers every window: its best vectors are the first
ones at or below its upper limit.

Anchors are written once in blocks of bounded size. Each task reads its own rows
once and compares them with one block after another, so rows are neither copied
nor shuffled, and the work is spread evenly whatever the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curato.llm.int_vectors import exact_products, matrix, usable_vectors, whole_numbers
from curato.llm.warc import open_store
from curato.sources.storage import materialize, output_dir

BLOCK_ANCHORS = 1024
#: Rows that a task holds at once, rows compared in one step, and in the first step, whose best rows rule out most others.
HELD_ROWS, STRIP_ROWS, FIRST_ROWS = 50_000, 4096, 256
LOWEST = np.iinfo(np.int64).min
FOUND = "anchor long, slot int, score long, id long, row long"


class Best:
    """The best ``k`` columns for each place, by score, then by column."""

    def __init__(self, places: int, k: int):
        self.k = k
        self.score, self.column = np.full((places, k), LOWEST), np.full((places, k), -1)

    def add(self, place: np.ndarray, column: np.ndarray, score: np.ndarray) -> None:
        """Take in candidates; columns must be higher than those of earlier calls."""
        held = np.nonzero(self.column >= 0)
        place, column, score = (np.concatenate(x) for x in ((held[0], place), (self.column[held], column), (self.score[held], score)))
        order = np.lexsort((column, -score, place))
        place, column, score = place[order], column[order], score[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        first = rank < self.k
        self.score[place[first], rank[first]], self.column[place[first], rank[first]] = score[first], column[first]


def _limits(positives: list[list[int]], high: int) -> np.ndarray:
    """Upper limits of each anchor's windows, highest first; anchors with fewer positives have unused ones at the end."""
    out = np.full((len(positives), max(map(len, positives), default=0)), LOWEST)
    for row, scores in zip(out, positives, strict=True):
        row[: len(scores)] = sorted((high * score // 100 for score in scores), reverse=True)
    return out


def _compare(anchors: pa.Table, numbers: np.ndarray, rows: np.ndarray, labels: np.ndarray, k: int, scale: int, window: tuple[int, int] | None) -> tuple[np.ndarray, ...]:
    """Best columns of ``numbers`` for a block of anchors: (anchor, slot, score, column).

    Without a window the rows of the anchor's own label compete, in one slot; with
    one, those of other labels that lie in at least one of its windows.
    """
    vectors = whole_numbers(matrix(anchors["vector"].combine_chunks()), scale)
    own, own_label = anchors["row"].to_numpy(), anchors["label"].to_numpy()
    if window:
        positives = anchors["positives"].to_pylist()
        upper = _limits(positives, window[1])
        least = np.array([min(-(-window[0] * score // 100) for score in scores) for scores in positives])
    else:
        upper, least = np.full((len(own), 1), np.iinfo(np.int64).max), np.full(len(own), LOWEST + 1)
    slots = upper.shape[1]
    best = Best(len(own) * slots, k)
    below = np.concatenate([upper[:, 1:], np.full((len(own), 1), LOWEST)], axis=1)
    below = np.maximum(below, least[:, None] - 1)  # a slot holds scores above this and up to its upper limit
    for at, stop in pairwise([0, *range(FIRST_ROWS, len(numbers), STRIP_ROWS), len(numbers)]):
        strip = slice(at, stop)
        score = exact_products(vectors, numbers[strip])
        same = own_label[:, None] == labels[strip]
        fits = ~same if window else same & (own[:, None] != rows[strip])
        for slot in range(slots):
            worst = best.score[slot::slots, -1]
            i, j = np.nonzero(fits & (score > np.maximum(below[:, slot], worst)[:, None]) & (score <= upper[:, slot, None]))
            if len(i):
                best.add(i * slots + slot, at + j, score[i, j])
    place, rank = np.nonzero(best.column >= 0)
    return own[place // slots], place % slots, best.score[place, rank], best.column[place, rank]


def _search(vectors: DataFrame, anchors: DataFrame, k: int, scale: int, window: tuple[int, int] | None = None) -> DataFrame:
    """The best ``k`` rows of each anchor and slot, as ``FOUND``."""
    spark = vectors.sparkSession
    folder = output_dir(spark, "anchors")
    anchors.repartition(max(1, -(-anchors.count() // BLOCK_ANCHORS))).write.option("maxRecordsPerFile", BLOCK_ANCHORS).parquet(folder)
    blocks = spark.read.schema(anchors.schema).parquet(folder).inputFiles()

    def compared(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).sort_by([("id", "ascending"), ("row", "ascending")]).combine_chunks()
        numbers = whole_numbers(matrix(table["vector"].combine_chunks()), scale)
        ids, rows, labels = (table[name].to_numpy() for name in ("id", "row", "label"))
        for block in blocks:
            store, path = open_store(block)
            anchors = pq.read_table(path, filesystem=store)
            if not anchors.num_rows:
                continue
            anchor, slot, score, column = _compare(anchors, numbers, rows, labels, k, scale, window)
            columns = [anchor, slot.astype(np.int32), score, ids[column], rows[column]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["anchor", "slot", "score", "id", "row"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= HELD_ROWS:
                yield from compared(held)
                held = []
        if held:
            yield from compared(held)

    place = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "row")
    found = vectors.select("row", "id", "label", "vector").mapInArrow(search, FOUND)
    return found.withColumn("place", F.row_number().over(place)).where(F.col("place") <= k).drop("place")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and positive, the ``n_negatives`` best rows of other labels in the positive's window.

    ``is_anchor`` chooses the anchors. Components become ``floor(scale * x)``; a
    score is the inner product with the anchor. Higher scores come first, then
    smaller ids. An anchor's positives are the first ``n_positives`` other rows
    of its label. A negative scores at least ``window[0]`` and at most
    ``window[1]`` per cent of the positive. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score; positives without
    negatives have no rows.

    Rows with a null id or label take no part, nor do vectors that are null,
    empty, hold null or non-finite components or are shorter than the longest.
    Repeated rows count each. Other columns are ignored, whatever their names.
    """
    label = F.col(label_column)
    named = vectors.where(label.isNotNull() & F.col(id_column).isNotNull())
    rows = usable_vectors(named, id_column, vector_column, F.xxhash64(label).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "candidates")
    anchors = rows.where("is_anchor").select("row", "id", "label", "vector")

    positives = materialize(_search(rows, anchors, n_positives, scale), "positives")
    scores = positives.groupBy("anchor").agg(F.collect_list("score").alias("positives"))
    kept = _search(rows, anchors.join(scores, anchors["row"] == scores["anchor"]).drop("anchor"), n_negatives, scale, window)
    negatives = kept.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "score"))).alias("negatives"))

    def inside(negative: Column) -> Column:
        share = 100 * negative["score"]
        return (share >= window[0] * F.col("positive_score")) & (share <= window[1] * F.col("positive_score"))

    pairs = positives.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(negatives, "anchor")
    best = F.slice(F.filter("negatives", inside), 1, n_negatives)
    mined = pairs.join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor").select("anchor_id", "positive_id", "positive_score", F.posexplode(best).alias("place", "negative"))
    return mined.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"), "positive_score", F.col("negative.score").alias("negative_score"))
