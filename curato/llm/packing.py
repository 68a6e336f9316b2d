"""Pack tokenised documents into training sequences by reciprocal classes.

A class k has slots of 1/k of a sequence, and a sequence of that class takes
exactly k pieces. Documents are cut into pieces that fill slots closely: a
table made once holds the cheapest way to spread any length over slots, padding
and a fixed cost per piece counted. Pieces of a class then go into its
sequences in order of arrival, without any search. Workers pack their own
documents independently, so nothing is shuffled. What is left at a worker's end
fills its last sequences one after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from curato.llm.batches import small_batches

CLASSES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
#: Tokens of padding that one cut less is worth.
CUT_COST = 16
MAX_CACHED_WORDS = 500_000
PUNCTUATION = b"!\"#$%&()*+,-./:;=?@[]_"
#: Small letters of the first two Latin blocks, in UTF-8.
PLAIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: Stands between words that are encoded together, this many at once.
SEPARATOR, RUN_WORDS = b"\x01", 200
SCHEMA = "id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids by word for vocabularies that drop white space and case, so that words can be encoded apart and remembered."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        (self.separator,) = self.tokenizer.encode(SEPARATOR.decode(), add_special_tokens=False).ids
        # words of small Latin letters need no normalising and no splitting, which cost more than the encoding itself
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        closing = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[closing] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        # special tokens are written "<|...|>" in lower case, so capitals count in texts with that mark
        words = [(data if b"<|" in data else data.lower()).split() for data in map(str.encode, texts)]
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        flat = [*chain.from_iterable(words)]
        found = [*map(self.known.get, flat)]
        if None in found:
            self._learn({word for word, ids in zip(flat, found, strict=True) if ids is None})
            found = [self.known[word] if ids is None else ids for word, ids in zip(flat, found, strict=True)]
        ends = [*accumulate(map(len, words), initial=0)]
        return [np.frombuffer(b"".join(found[a:b]), np.uint32) for a, b in pairwise(ends)]

    def _learn(self, words: set[bytes]) -> None:
        """Remember the token ids of new words."""
        # punctuation after a letter is always encoded apart from it
        stems = {word: stem for word in words if (stem := word.rstrip(PUNCTUATION)) != word and stem[-1:].isalpha() and b"<|" not in word}
        rest = {word[len(stem) :] for word, stem in stems.items()}
        new = words.difference(stems).union(stems.values(), rest).difference(self.known)
        # many words as one text cost less than each alone; a word with the separator in it stays alone
        plain = [word for word in new if PLAIN_WORD.fullmatch(word)]
        new.difference_update(plain)
        alone = [word for word in new if SEPARATOR in word]
        others = [*new.difference(alone)]
        self._learn_runs(self.plain, b" ", [plain[i : i + RUN_WORDS] for i in range(0, len(plain), RUN_WORDS)])
        self._learn_runs(self.tokenizer, b" " + SEPARATOR + b" ", [[word] for word in alone] + [others[i : i + RUN_WORDS] for i in range(0, len(others), RUN_WORDS)])
        self.known.update([(word, self.known[stem] + self.known[word[len(stem) :]]) for word, stem in stems.items()])

    def _learn_runs(self, encoder: Tokenizer, between: bytes, runs: list[list[bytes]]) -> None:
        """Encode each run of words as one text and cut the ids: after a word's last token, or around separators."""
        texts = [between.join(run).decode() for run in runs]
        for run, encoded in zip(runs, encoder.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, np.uint32)
            data = ids.tobytes()
            if len(run) == 1:
                starts, ends = [0], [len(data)]
            elif encoder is self.plain:
                ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
                starts = [0, *ends[:-1]]
            else:
                cuts = (4 * np.flatnonzero(ids == self.separator)).tolist()
                starts, ends = [0, *(cut + 4 for cut in cuts)], [*cuts, len(data)]
            self.known.update((word, data[a:b]) for word, a, b in zip(run, starts, ends, strict=True))


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, built once per worker."""
    return WordTokenizer(path)


@lru_cache(maxsize=4)
def cuts(capacity: int) -> list[tuple[int, int]]:
    """For each length up to the capacity: the class and the length of the first piece to cut off."""
    cost, first = [0], [(0, 0)]
    for length in range(1, capacity + 1):
        ways = []
        for k in CLASSES:
            slot = capacity // k
            taken = min(slot, length)
            if taken:
                ways.append((CUT_COST + slot - taken + cost[length - taken], k, taken))
        best = min(ways)
        cost.append(best[0])
        first.append(best[1:])
    return first


class _Bins:
    """The open sequences of one worker."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def add(self, name, ids: np.ndarray) -> Iterator[tuple]:
        """Cut a document and return the rows of the sequences that it completes."""
        start, table = 0, cuts(self.capacity)
        while start < len(ids):
            k, length = table[min(self.capacity, len(ids) - start)]
            pieces = self.open.setdefault(k, [])
            pieces.append((name, start, ids[start : start + length], len(ids)))
            start += length
            if len(pieces) == k:
                yield from self.sequence(self.open.pop(k))

    def sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for name, start, ids, total in pieces:
            yield name, start, len(ids), ids.astype("<u4").tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def rest(self) -> Iterator[tuple]:
        """Fill the last sequences with what is left, cutting pieces at their ends."""
        filled, room = [], self.capacity
        for name, start, ids, total in chain.from_iterable(self.open.values()):
            while len(ids):
                filled.append((name, start, ids[:room], total))
                start, ids, room = start + len(filled[-1][2]), ids[room:], room - len(filled[-1][2])
                if not room:
                    yield from self.sequence(filled)
                    filled, room = [], self.capacity
        yield from self.sequence(filled)


def pack_documents(docs: DataFrame, vocabulary: str, end_token: int, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every whole text, followed by ``end_token``, into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is a file that every machine has. Returns one row per piece:
    the document's id, ``start`` (its tokens before the piece), ``length``,
    ``ids`` (unsigned 32-bit little-endian integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. A null text counts as empty:
    one piece with the end token. Null and repeated ids are packed like any
    other. Further columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = SCHEMA.format(id=dict(texts.dtypes)["id"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, bins, end = tokenizer(vocabulary), _Bins(capacity, TaskContext.get().partitionId() << 40), np.array([end_token], np.uint32)
        kind = None
        for batch in small_batches(batches):
            kind = batch.schema.field(0).type
            encoded = own.encode([text or "" for text in batch.column(1).to_pylist()])
            yield _rows([row for name, ids in zip(batch.column(0).to_pylist(), encoded, strict=True) for row in bins.add(name, np.concatenate([ids, end]))], kind)
        if kind is not None:
            yield _rows(list(bins.rest()), kind)

    return texts.mapInArrow(packed, schema).withColumnRenamed("id", id_column)


def _rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 7
    kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
