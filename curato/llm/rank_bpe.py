"""Byte-level BPE by ranks, merging with a segment tree.

A text is cut into pieces by the split pattern. Over the byte positions of a
piece, a segment tree holds the lowest rank of any two neighbouring tokens, the
leftmost one among equals. The root names the next merge; the merge changes the
pairs of at most three positions, each updated from its leaf towards the root.
Encoding thus takes time close to linear in the length of a piece, even if it is
one very long run of letters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.batches import small_batches
from curato.llm.bpe import PIECES, SPACE, Memo

NO_PAIR = 1 << 62


class PairTree:
    """The lowest rank of all neighbouring pairs and where it lies, under changes of single positions."""

    def __init__(self, ranks: list[int]):
        self.width = 1 << max(0, len(ranks) - 1).bit_length()
        # rank and position in one number, so that the smallest one is the leftmost of the lowest rank
        leaves = [NO_PAIR if rank < 0 else rank * self.width + at for at, rank in enumerate(ranks)]
        self.nodes = [NO_PAIR] * self.width + leaves + [NO_PAIR] * (self.width - len(ranks))
        for node in range(self.width - 1, 0, -1):
            self.nodes[node] = min(self.nodes[2 * node], self.nodes[2 * node + 1])

    def lowest(self) -> int:
        """Position of the next pair to merge, or -1."""
        return -1 if self.nodes[1] == NO_PAIR else self.nodes[1] & (self.width - 1)

    def set(self, at: int, rank: int) -> None:
        """Change the rank at a position; below 0 for none."""
        nodes, node = self.nodes, self.width + at
        nodes[node] = NO_PAIR if rank < 0 else rank * self.width + at
        while node > 1:
            low = min(nodes[node], nodes[node ^ 1])
            node >>= 1
            if nodes[node] == low:
                break
            nodes[node] = low


class RankCodec:
    """Encoder and decoder of a file with one base64 token and its rank per line."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = Memo(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes())
        self.after_space = Memo(lambda part: self.encode_part(" " + part))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        rank, size = self.ranks.get, len(piece)
        tree = PairTree([rank(piece[i : i + 2], -1) for i in range(size - 1)])
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))  # by a token's first byte: its end, the token before
        while (at := tree.lowest()) >= 0:
            right = end[at]
            stop = end[at] = end[right]
            if right < size - 1:
                tree.set(right, -1)
            if stop < size:
                before[stop] = at
            tree.set(at, rank(piece[at : end[stop]], -1) if stop < size else -1)
            if at:
                tree.set(before[at], rank(piece[before[at] : stop], -1))
        out, at = [], 0
        while at < size:
            out.append(self.ranks[piece[at : end[at]]])
            at = end[at]
        return out

    def encode_part(self, part: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(part)))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as unsigned 32-bit little-endian integers; no string is special."""
        first, *others = SPACE.split(text)
        return self.encode_part(first) + b"".join(map(self.after_space.__getitem__, others))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def rank_codec(path: str) -> RankCodec:
    """The codec of a rank file, built once per worker."""
    return RankCodec(path)


def encode_documents(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    ``ranks`` is a file that every machine has. Returns one row per input row:
    the id, ``n_tokens``, ``ids`` (unsigned 32-bit little-endian integers) and
    ``decoded`` (bytes). A null text counts as empty, which has no tokens. Null
    and repeated ids are encoded like any other. Other columns are ignored,
    whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = rank_codec(ranks)
        for batch in small_batches(batches):
            ids = [own.encode(text or "") for text in batch.column(1).to_pylist()]
            columns = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_tokens", "ids", "decoded"])

    out = texts.mapInArrow(encoded, f"id {dict(texts.dtypes)['id']}, n_tokens long, ids binary, decoded binary")
    return out.withColumnRenamed("id", id_column)
