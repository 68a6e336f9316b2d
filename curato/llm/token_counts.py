"""Token counts that follow edits without encoding the whole text again.

A document is cut into segments of whole pieces of the vocabulary's split
pattern. A tree over the segments holds characters and tokens of every subtree.
An edit finds its segments by descending the tree, encodes them again together
with the text just before, whose last piece may now end elsewhere, goes on until
the pieces meet an old boundary again, and updates the sums above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.batches import small_batches
from curato.llm.bpe import PIECES, BytePairCodec, codec

#: Characters after which a segment ends with its piece.
SEGMENT_CHARS = 256
#: Where a piece ends depends on no more characters after it than this.
CONTEXT = 4


class CountedText:
    """A text with the token counts of its segments. Special tokens' strings count as ordinary text."""

    def __init__(self, text: str, own: BytePairCodec):
        self.own, self.encoded_chars = own, 0
        self.segments: list[str] = []
        self._build([*self._cut(text, len(text))])

    def _cut(self, text: str, stop: int) -> Iterator[tuple[str, int]]:
        """Segments of a text up to a piece's end, each with its tokens."""
        begin, tokens, end = 0, 0, 0
        for piece in PIECES.finditer(text):
            if end == stop:
                break
            end = piece.end()
            tokens += len(self.own.pieces[piece[0]]) // 4
            if end - begin >= SEGMENT_CHARS or end == stop:
                self.encoded_chars += end - begin
                yield text[begin:end], tokens
                begin, tokens = end, 0

    def _build(self, segments: list[tuple[str, int]]) -> None:
        self.segments = [text for text, _ in segments]
        self.width = 1 << max(0, len(segments) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)  # node i has the children 2i and 2i + 1
        self.sums[self.width : self.width + len(segments)] = [(len(text), n) for text, n in segments] or np.empty((0, 2))
        for level in (1 << k for k in range(self.width.bit_length() - 2, -1, -1)):
            self.sums[level : 2 * level] = self.sums[2 * level : 4 * level].reshape(-1, 2, 2).sum(axis=1)

    @property
    def n_chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def _find(self, at: int) -> tuple[int, int]:
        """The segment with the character at a position, and the characters before the segment."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if at - before >= self.sums[node, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.width, before

    def edit(self, start: int, removed: int, added: str) -> None:
        """Replace ``removed`` characters from ``start`` on; positions beyond the end mean the end."""
        start = min(max(start, 0), self.n_chars)
        stop = min(start + max(removed, 0), self.n_chars)
        if not self.segments:
            return self._build([*self._cut(added, len(added))])
        first, before = self._find(min(start, self.n_chars - 1))
        reach = before - CONTEXT
        while first and before > reach:
            first -= 1
            before -= len(self.segments[first])
        last, last_before = self._find(min(stop, self.n_chars - 1))
        old = "".join(self.segments[first : last + 1])
        text = old[: start - before] + added + old[stop - before :]
        last += 1
        while True:  # take in more until a piece ends where an old segment does, with text after it to show that it ends there
            ahead, beyond = "", last
            while beyond < len(self.segments) and len(ahead) < CONTEXT:
                ahead, beyond = ahead + self.segments[beyond], beyond + 1
            if not ahead or len(text) in {piece.end() for piece in PIECES.finditer(text + ahead)}:
                break
            text, last = text + ahead, beyond
        self._replace(first, last, [*self._cut(text + ahead, len(text))])

    def _replace(self, first: int, last: int, new: list[tuple[str, int]]) -> None:
        if len(new) != last - first:
            counts = self.sums[self.width : self.width + len(self.segments), 1].tolist()
            old = [*zip(self.segments, counts, strict=True)]
            return self._build(old[:first] + new + old[last:])
        for i, (text, n) in enumerate(new, first):
            self.segments[i] = text
            node = self.width + i
            change = np.array([len(text), n]) - self.sums[node]
            while node:
                self.sums[node] += change
                node //= 2


def count_edited(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", edits_column: str = "edits") -> DataFrame:
    """Token counts of whole texts before and after their edits.

    Edits are an array of (start, removed, added) in code points, applied in
    order. Returns one row per input row: the id, ``n_tokens_before``,
    ``n_tokens``, ``n_chars`` and ``n_chars_encoded`` (characters encoded again
    for the edits). Null texts are empty; null edits, and null fields in them,
    change nothing. Other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(edits_column).cast("array<struct<start:long,removed:long,added:string>>").alias("edits"))
    names = ["n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in small_batches(batches):
            out = []
            for text, edits in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                counted_text = CountedText(text or "", own)
                before, counted_text.encoded_chars = counted_text.n_tokens, 0
                for edit in edits or []:
                    if edit and edit["start"] is not None:
                        counted_text.edit(edit["start"], edit["removed"] or 0, edit["added"] or "")
                out.append((before, counted_text.n_tokens, counted_text.n_chars, counted_text.encoded_chars))
            columns = np.array(out, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["id", *names])

    return rows.mapInArrow(counted, f"id {dict(rows.dtypes)['id']}, " + ", ".join(f"{n} long" for n in names)).withColumnRenamed("id", id_column)
