"""Vectors as whole numbers, and exact products of them by floating-point matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Double precision holds every integer up to this one.
EXACT = 2**53


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, *others: Column) -> DataFrame:
    """The rows whose vector can be computed with, as (id, vector, others).

    Left out are vectors that are null, empty, hold null or non-finite
    components, or are shorter than the longest one that remains.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), *others)
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    return rows.where(F.size("vector") == (width or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of one length, one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def whole_numbers(rows: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component. Squared distances between such rows must fit 64 bits."""
    scaled = np.floor(rows * scale)
    if scaled.size and 4 * rows.shape[1] * float(np.abs(scaled).max()) ** 2 >= 2**63:
        raise ValueError("vector components are too large for 64-bit distances")
    return scaled.astype(np.int64)


def _limbs(numbers: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of at most ``bits`` bits that add up to the numbers once shifted; the last part carries the sign."""
    shift = 0
    while numbers.size and max(-int(numbers.min()), int(numbers.max())) >= 1 << bits:
        yield shift, (numbers & ((1 << bits) - 1)).astype(np.float64)
        numbers = numbers >> bits
        shift += bits
    yield shift, numbers.astype(np.float64)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of 64-bit integers, exact while the results fit 64 bits.

    Numbers are split into limbs so short that no sum of products reaches 2^53.
    Each pair of limbs is then one ordinary matrix product without rounding,
    and the shifted products add up in 64-bit integers.
    """
    bits = (EXACT // max(1, left.shape[1])).bit_length() - 1 >> 1
    out = np.zeros((len(left), len(right)), np.int64)
    others = [*_limbs(right, bits)]
    for i, a in _limbs(left, bits):
        for j, b in others:
            out += (a @ b.T).astype(np.int64) << (i + j)
    return out
