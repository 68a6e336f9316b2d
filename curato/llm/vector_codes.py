"""Compress vectors to short codes by exact product quantisation.

Vectors are cut into equal parts, and each part position has a codebook. A
part's code is the index of the nearest entry. Everything is computed in whole
numbers, distances by exact matrix products of limbs, so codes never depend on
how rows are spread over machines. To fit the codebooks, tasks add up the parts
nearest to each entry and return only these sums, which are as many as the
codebooks have numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.batches import small_batches
from curato.llm.int_vectors import exact_products, matrix, whole_numbers


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part, the first of equally near ones, and the squared distance to it."""
    distances = (parts**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1) - 2 * exact_products(parts, entries)
    codes = distances.argmin(axis=1)
    return codes, distances[np.arange(len(parts)), codes]


class VectorCodes:
    """Codebooks for vectors cut into equal parts: an array by part, entry and position."""

    def __init__(self, codebooks: np.ndarray, scale: int):
        self.codebooks, self.scale = codebooks, scale

    @classmethod
    def fit(cls, rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> VectorCodes:
        """Fit codebooks to the columns id and vector of ``usable_vectors``.

        Components become ``floor(scale * x)``. The first codebooks are the
        parts of the ``entries`` vectors with the smallest ids, null ids last.
        Each round moves every entry to the mean of its parts, rounded down;
        unused entries stay. Repeated rows count each. ``parts`` must divide the
        length of the vectors, and ``entries`` is at most 256, so that a code is
        one byte. Without rows the codebooks have no entries.
        """
        if not 1 <= entries <= 256:
            raise ValueError("a codebook has 1 to 256 entries")
        first = [row["vector"] for row in rows.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
        start = whole_numbers(np.array(first, np.float64) if first else np.empty((0, parts)), scale)
        if start.shape[1] % parts:
            raise ValueError(f"vectors of length {start.shape[1]} can't be cut into {parts} equal parts")
        codes = cls(np.ascontiguousarray(start.reshape(len(first), parts, start.shape[1] // parts).swapaxes(0, 1)), scale)
        for _ in range(rounds if first else 0):
            codes = codes.improved(rows)
        return codes

    def _numbers(self, column: pa.Array) -> np.ndarray:
        """Parts of a batch of vectors, by part position first."""
        return whole_numbers(matrix(column), self.scale).reshape(len(column), len(self.codebooks), -1).swapaxes(0, 1)

    def improved(self, rows: DataFrame) -> VectorCodes:
        """Codebooks with every entry moved to the rounded mean of the parts nearest to it."""

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(self.codebooks), np.zeros(self.codebooks.shape[:2], np.int64)
            for batch in small_batches(batches):
                for part, (numbers, entries) in enumerate(zip(self._numbers(batch.column(0)), self.codebooks, strict=True)):
                    code, _ = nearest(numbers, entries)
                    np.add.at(sums[part], code, numbers)
                    counts[part] += np.bincount(code, minlength=len(entries))
            used = np.flatnonzero(np.repeat(counts.ravel(), sums.shape[2]))
            columns = [used, sums.ravel()[used], np.repeat(counts.ravel(), sums.shape[2])[used]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "total", "n"])

        found = rows.select("vector").mapInArrow(summed, "place long, total long, n long")
        moved = self.codebooks.copy()
        for row in found.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            moved.ravel()[row["place"]] = row["total"] // row["n"]
        return VectorCodes(moved, self.scale)

    def encode(self, rows: DataFrame) -> DataFrame:
        """One row per row of ``usable_vectors``: its columns but the vector, ``code`` (a byte per part) and ``error`` (the squared distance to its entries)."""
        kept = [f for f in rows.schema if f.name != "vector"]
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "code binary", "error long"])

        def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                found = [nearest(numbers, entries) for numbers, entries in zip(self._numbers(batch.column(len(kept))), self.codebooks, strict=True)]
                code = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                columns = [pa.array([row.tobytes() for row in code], pa.binary()), pa.array(sum(d for _, d in found), pa.int64())]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], [*(f.name for f in kept), "code", "error"])

        return rows.select(*(F.col(f.name) for f in kept), "vector").mapInArrow(coded, schema)
