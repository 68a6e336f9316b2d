"""Byte-level BPE in linear time: token matches, checked pairwise, with backtracking.

A text is cut into pieces by the vocabulary's split pattern. Within a piece an
Aho-Corasick automaton gives the longest token from each position on. The
encoder takes it if it is compatible with the token before, meaning that BPE
would have left exactly this pair; else it tries the next shorter token, and
steps back when none is left. Because any two neighbours of a true BPE result
are compatible and only one sequence has that property throughout, the result
equals merging step by step. Decoding gathers bytes by a table of offsets.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.batches import small_batches

#: The split pattern that belongs to this family of vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Before a space with a character other than white space after it, that pattern always cuts.
SPACE = re.compile(r" (?=\S)")
MAX_CACHED = 500_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Memo(dict):
    """Results of a function, computed when first asked for; emptied when they outgrow their bound. Long keys aren't held."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= 40:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[key] = value
        return value


class BytePairCodec:
    """Encoder and decoder of one vocabulary file. Inside, bytes are characters 0 to 255."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = {ord(letter): b for letter, b in byte_letters().items()}
        vocab = {token.translate(letters): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: token.encode("latin-1") for token, i in vocab.items()} | {i: token.encode() for token, i in self.special.items()}
        ordered = [names.get(i, b"") for i in range(max(names) + 1)]
        self.offsets = np.cumsum([0, *map(len, ordered)])
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)

        self.length = [len(token) for token in ordered]
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (part.translate(letters) for part in (pair if isinstance(pair, list) else pair.split(" ")))
            a, b = vocab[left], vocab[right]
            self.merge_rank[a, b] = rank
            self.parts.setdefault(vocab[left + right], (rank, a, b))
        self.shorter = {i: next((vocab[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in vocab), -1) for token, i in vocab.items()}
        self.matcher = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.matcher.add_word(token, i)
        self.matcher.make_automaton()
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pairs = Memo(lambda pair: self.compatible(*pair))
        self.pieces = Memo(lambda piece: array("I", self.encode_piece(piece)).tobytes())
        self.after_space = Memo(lambda part: self.encode_part(" " + part))

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side."""
        # Undo the merges inside both tokens, latest first, watching the seam. A merge across
        # the seam that comes before the merge just undone would have happened instead of it;
        # at equal rank the pair further left goes first.
        limit = float("inf")
        while True:
            if self.merge_rank.get((left, right), limit) < limit:
                return False
            in_left, in_right = self.parts.get(left), self.parts.get(right)
            if in_left and (not in_right or in_left[0] > in_right[0]):
                limit, left = in_left[0], in_left[2]
            elif in_right:
                limit, right = in_right[0] + 0.5, in_right[1]
            else:
                return True

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of one piece."""
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        longest, pairs, length = self.matcher.iter_long, self.pairs, self.length
        size, out = len(data), []
        dead: set[int] = set()
        at, before, ahead = 0, -1, longest(data)
        token = next(ahead)[1]
        while True:
            end = at + length[token]
            if end not in dead and (before < 0 or pairs[before, token]):
                out.append(token)
                if end == size:
                    return tuple(out)
                ahead = ahead or longest(data, end)
                at, before, token = end, token, next(ahead)[1]
                continue
            ahead = None  # the matches after a shorter token are other ones
            if self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                dead.add(at)
                token = out.pop()
                at -= length[token]
                before = out[-1] if out else -1

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; a special token's own string becomes that token."""
        if self.special_pattern and any(token in text for token in self.special):
            parts = self.special_pattern.split(text)
            return np.concatenate([np.array([self.special[p]], np.uint32) if i % 2 else self.encode_plain(p) for i, p in enumerate(parts)])
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> np.ndarray:
        """Token ids of a text without special tokens."""
        first, *others = SPACE.split(text)
        return np.frombuffer(self.encode_part(first) + b"".join(map(self.after_space.__getitem__, others)), np.uint32)

    def encode_part(self, part: str) -> bytes:
        """Token ids, as 32-bit integers, of a stretch of text between two cuts."""
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(part)))

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that aren't UTF-8 become replacement characters."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + np.uint32(1)] - starts
        before = np.cumsum(sizes) - sizes
        return self.bytes[np.repeat(starts - before, sizes) + np.arange(sizes.sum())].tobytes().decode(errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, built once per worker."""
    return BytePairCodec(path)


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    ``vocabulary`` is a file that every machine has. Returns one row per input
    row: the id, ``n_tokens``, ``ids`` (unsigned 32-bit little-endian integers)
    and ``decoded``. A null text counts as empty, which has no tokens. Other
    columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in small_batches(batches):
            ids = [own.encode(text or "") for text in batch.column(1).to_pylist()]
            columns = [pa.array(map(len, ids), pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(map(own.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_tokens", "ids", "decoded"])

    out = texts.mapInArrow(encoded, f"id {dict(texts.dtypes)['id']}, n_tokens long, ids binary, decoded string")
    return out.withColumnRenamed("id", id_column)
