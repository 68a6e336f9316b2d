"""Hard negatives, vector codes and rank-based encoding against plain computations. All vectors and texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from curato.llm import hard_negatives, rank_bpe
from curato.llm.bpe import PIECES
from curato.llm.int_vectors import exact_products, usable_vectors
from curato.llm.vector_codes import VectorCodes

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "vec_id long, embedding array<double>, label int, row string, score long, anchor int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Clustered vectors with ties, repeated rows, nulls in every column and unusable vectors."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i - 20, (centres[rng.integers(6)] + rng.normal(size=8) / 2).round(1).tolist(), int(rng.integers(4))) for i in range(300)]
    rows += rows[:10] + [(rows[0][0], rows[5][1], 1)]
    rows += [(None, rows[0][1], 1), (500, rows[0][1], None), (501, None, 1), (502, [], 1), (503, [None] * 8, 1), (504, [float("nan")] * 8, 1), (505, [float("inf")] * 8, 1), (506, [1.0, 2.0], 1), (507, [0.0] * 8, 1)]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*row, "clash", 1, 2) for row in vectors], SCHEMA)


def usable(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[1] and len(row[1]) == 8 and all(x is not None and np.isfinite(x) for x in row[1])]


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(1)
    for top in (10, 2**20, 2**29):
        a, b = rng.integers(-top, top, (5, 7)), rng.integers(-top, top, (6, 7))
        assert exact_products(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


def test_hard_negatives_equal_brute_force(table, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, v, label in usable(vectors) if i is not None and label is not None]
    want = []
    for at, (anchor, label, vector) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other) for j, (i, other, v) in enumerate(rows) if j != at)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            want += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:3], 1)]
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100


def test_vector_codes_equal_plain_clustering(table, vectors):
    rows = sorted(usable(vectors), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    numbers = np.floor(256 * np.array([r[1] for r in rows])).astype(int).reshape(len(rows), 4, 2)
    books = [numbers[:16, part].tolist() for part in range(4)]

    def nearest(part, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry, strict=True)), i) for i, entry in enumerate(books[part]))

    for _ in range(2):
        groups = [[[] for _ in range(16)] for _ in range(4)]
        for row in numbers.tolist():
            for part, x in enumerate(row):
                groups[part][nearest(part, x)[1]].append(x)
        books = [[[sum(c) // len(c) for c in zip(*group, strict=True)] if group else old for group, old in zip(groups[part], books[part], strict=True)] for part in range(4)]
    usable_rows = usable_vectors(table, "vec_id", "embedding", F.col("label"))
    codes = VectorCodes.fit(usable_rows, parts=4, entries=16)
    assert codes.codebooks.tolist() == books
    found = [[nearest(part, x) for part, x in enumerate(row)] for row in numbers.tolist()]
    want = [(r[0], r[2], bytes(i for _, i in f), sum(d for d, _ in f)) for r, f in zip(rows, found, strict=True)]
    assert sorted(map(str, ((r[0], r[1], bytes(r[2]), r[3]) for r in codes.encode(usable_rows).collect()))) == sorted(map(str, want))


def test_ranks_encode_like_the_library(spark):
    draw = random.Random(8)
    texts = [None, "", " ", "<|endoftext|>", "one", "one", "a\u0085b   c", *("".join(draw.choice("aeothns'  \nэта漢字كتاب🙂12!") for _ in range(80)) for _ in range(200)), "abcdefg" * 30_000]
    table = spark.createDataFrame([(i if i else None, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, id int")
    library = tiktoken.Encoding("test", pat_str=PIECES.pattern, mergeable_ranks=rank_bpe.rank_codec(RANKS).ranks, special_tokens={})
    got = {r["doc_id"] or 0: r for r in rank_bpe.encode_documents(table, RANKS).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert (np.frombuffer(got[i]["ids"], "<u4").tolist(), got[i]["n_tokens"], bytes(got[i]["decoded"])) == (ids, len(ids), (text or "").encode())


def test_empty_tables(table):
    none = table.where("false")
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
    rows = usable_vectors(none, "vec_id", "embedding")
    assert VectorCodes.fit(rows).encode(rows).count() == 0
    assert rank_bpe.encode_documents(none.selectExpr("vec_id AS doc_id", "row AS text"), RANKS).count() == 0
