"""The training-data operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curato.llm import bpe, chat, licenses, near_dedup, packing, quality, secrets, token_counts, vectors, warc
from curato.llm.shingles import shingle_set

DOCS = "doc_id long, text string, source string, kept string, node long"
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    out: list[str | None] = [None, "", " \n\t", "one", "One", "one two", "<|endoftext|> x", "a  b\n\n c'll é漢🙂 12", "# $ *\n# $ *\n# $ *"]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.randrange(60, 200))]
        for edits in (0, 0, 1, 2, 4, 8, 16):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            out.append(" ".join(copy))
    return [*out, " ".join(draw.choice(words) for _ in range(30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"host{i % 3}" if i % 5 else None, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[-2], None, None, None)], DOCS)


def components(n: int, links: list[tuple[int, int]]) -> list[int]:
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [set(shingle_set(t, 3).tolist()) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs, words_each=3, percent=85).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == components(len(texts), links)
    assert got[None]["kept"] and got[None]["component_id"] is None
    kept = near_dedup.drop_copies(docs, words_each=3, percent=85)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}


def test_rows_with_one_id_are_told_apart_by_text(spark):
    draw = random.Random(9)
    first, second, third = (" ".join(f"w{draw.randrange(500)}" for _ in range(80)) for _ in range(3))
    near = second + " end"
    rows = [(5, first, 1), (5, second, 2), (6, near, 3), (7, third, 4), (7, third, 5), (8, first, 6), (6, "", 7), (6, None, 8), (None, first, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    got = sorted((r["doc_id"], r["component_id"]) for r in near_dedup.near_duplicates(docs).where("doc_id is not null").collect())
    assert got == [(5, 5), (5, 5), (6, 5), (6, 6), (6, 6), (7, 7), (7, 7), (8, 5)]
    kept = {r["row"] for r in near_dedup.drop_copies(docs).collect()}
    assert kept - {4, 5} == {1, 2, 7, 8, 9} and len(kept & {4, 5}) == 1


def test_quality_measures_and_hosts(docs, texts):
    got = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)} if len(runs) < 1000 else None
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert covered is None or got[i]["n_repeat_words"] == len(covered)
    assert got[8]["n_dup_lines"] == 2 and got[8]["n_symbols"] == 9 and got[0]["base_failed"]
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}


def test_quality_limits_follow_the_host(spark):
    def text(symbols: int) -> str:
        return " ".join([*(f"w{i}" for i in range(100 - symbols)), *"|" * symbols])

    rows = [(f"host{h}", "too short" if i < 10 else text(0)) for h in range(9) for i in range(100)]
    rows += [("worse", "too short" if i < 25 else text(0)) for i in range(100)]  # below a third, yet far more than elsewhere
    rows += [(host, text(symbols)) for host in ("host0", "worse", None) for symbols in (5, 15, 45)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    got = {r["doc_id"]: r["kept"] for r in quality.judge_documents(docs).collect()}
    assert [got[i] for i in range(1000, 1009)] == [True, True, False, True, False, False, True, True, False]
    assert sum(got[i] for i in range(1000)) == 9 * 90 + 75


def test_secrets_are_found_and_redacted(spark):
    key = base64.b64encode(hashlib.sha256(b"made up").digest()).decode()[:40]
    rows = [(1, f"é token = '{'0a' * 15}' end"), (2, f"see {key} here"), (3, "password=abc AKIA" + "Q7" * 8), (4, None), (5, ""), (6, "an ordinary international_conference_of_words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    ordinary = [*(f"{c}e" for c in letters), "international_conference_of_people", "words_of_an_ordinary_language"] * 300
    digests = [base64.b64encode(hashlib.sha256(str(i).encode()).digest()).decode() for i in range(2000)]
    samples = spark.createDataFrame([(w, False) for w in ordinary] + [(w, True) for w in digests], "string string, is_random boolean")
    ratios = secrets.fit_ratios(samples)
    found = secrets.scan_secrets(docs, ratios).withColumn("clean", secrets.redact(F.col("text"), F.col("secrets")))
    got = {r["doc_id"]: r for r in found.select("doc_id", "secrets", "clean").collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in got[1]["secrets"] if s["kind"] != "random"] == [("assign", 2, 41), ("hex", 11, 41)]
    assert [s["kind"] for s in got[2]["secrets"]] == ["random"] and got[2]["clean"] == "see [secret] here"
    assert "access" in [s["kind"] for s in got[3]["secrets"]] and got[3]["clean"].startswith("password=abc [secret]")
    assert got[4]["secrets"] == got[5]["secrets"] == got[6]["secrets"] == []


def test_secret_patterns_equal_python_and_scale(spark):
    draw = random.Random(6)
    parts = ["token=", "api-key", "api_key", "Secret", '" : "', " = ", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "é🙂", " ", "\n", "pass", "password", ":", "x_y-z.w+"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(300)]
    texts += ["é password=abcdef\n" * 5000, None, ""]  # made-up passwords
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumns({"secrets": F.lit("clash"), "kind": F.lit(1)})
    ratios = secrets.fit_ratios(spark.createDataFrame([], "string string, is_random boolean"))
    found = {r["doc_id"]: r["secrets"] for r in secrets.scan_secrets(docs, ratios).collect()}
    patterns = {
        "assign": (re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    for i, text in enumerate(texts):
        want = [(m.start(), rank, m.end(), kind) for rank, (kind, (p, group, least)) in enumerate(patterns.items()) for m in p.finditer(text or "") if len(m[group]) >= least]
        assert [tuple(s) for s in found[i] if s["kind"] != "random"] == sorted(want)


def test_encoding_equals_the_tokenizer_library(docs, texts):
    library = Tokenizer.from_file(BYTES)
    got = {r["doc_id"]: r for r in bpe.encode_documents(docs, BYTES).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["decoded"] == (text or "")


def test_packing_keeps_every_token_once(docs, texts):
    library = Tokenizer.from_file(WORDS)
    rows = [r for r in packing.pack_documents(docs, WORDS, 2).collect() if r["doc_id"] is not None]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, WORDS, 2).collect():
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in rows:
        by_doc[r["doc_id"]].append((r["start"], r["ids"]))
    for i, text in enumerate(texts):
        assert np.frombuffer(b"".join(x for _, x in sorted(by_doc[i])), "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    rows = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0, 0.1, 0.25, 0.35)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    links = [(a, b) for a, b in np.argwhere(close).tolist() if a > b]
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert [got[i]["n_links"] for i in range(len(rows) + 5)] == [*(close.sum(axis=1) - 1), *[0] * 5]
    assert [got[i]["component_id"] for i in range(len(rows) + 5)] == components(len(rows) + 5, links)


def test_vectors_with_one_id_are_told_apart(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.99, 0.05]), (2, [0.0, 1.0]), (-3, [0.99, 0.04])]
    got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == [(-3, 2, -3), (1, 2, -3), (2, 0, 2), (2, 2, -3)]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/1", "x"), (2, "http://a/ 2", "same é"), (3, None, "same é"), (4, "http://b", None), (5, "http://b", ""), (None, None, "x"), (-5, None, "z"), (-6, None, "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    index = spark.createDataFrame(warc.write_archives(table, folder).collect(), warc.INDEX)
    got = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {1: ("response", None), 2: ("revisit", 3), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None), None: ("response", None), -5: ("response", None), -6: ("revisit", -5)}
    assert bytes(got[3]["payload"]).decode() == "same é"
    assert got[2]["payload_digest"] == base64.b32encode(hashlib.sha1("same é".encode()).digest()).decode() and got[2]["payload_bytes"] == 7


def test_chat_events_fold_and_read_back(spark):
    events = [
        (1, 0, 0, "message", "user", "hi </turn>\n### Assistant: \\"),
        (1, 1, 0, "message", "assistant", "wro"), (1, 1, 1, "regenerate", None, None), (1, 1, 2, "delta", None, "go"), (1, 1, 3, "delta", None, "od #"),
        (1, 2, 0, "message", "user", "typo"), (1, 2, 1, "edit", None, "fixed"),
        (2, 0, 0, "message", None, None),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string"))
    rows = sorted(formatted.collect(), key=lambda r: (r["conv_id"], r["position"]))
    assert [chat.parse(r["formatted"]) for r in rows] == [("user", events[0][5]), ("assistant", "good #"), ("user", "fixed"), ("", "")]
    got = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[1]["loss_sha256"]) == (3, 6, hashlib.sha256(b"good #").hexdigest())


def test_licence_notices_and_ordinary_text():
    model = licenses.LicenceClassifier(["the weather was fine in the version of the story", "they went under the bridge and used it for the work", "any person in this general area"])
    text = "A tale.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License. The driver needs a licence to drive."
    assert [(name, text[a:b]) for name, a, b in model.notices(text)] == [("apache", text.split("\n")[1]), ("mit", "Released under the MIT License.")]
    assert model.notices("") == []


def test_notices_of_ordinary_words_are_found():
    ordinary = ["the public garden opened in may", "her domain was the kitchen", "all seats in the hall are reserved", "they fought for equal rights", "it was released into the wild"]
    model = licenses.LicenceClassifier(ordinary * 100)
    assert [x[0] for x in model.notices("Released into the public domain.\nAll rights reserved.")] == ["public-domain", "proprietary"]
    assert model.notices("All seats in the public hall were reserved. Equal rights in every domain.") == []


def test_edited_counts_equal_full_encoding(monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", 6)
    own, draw = bpe.codec(BYTES), random.Random(3)
    parts = ["a", "th", " ", "  ", "\n", "'s", "'ll", "l", "é", "漢", "23", "!", "..."]
    for _ in range(400):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(60)))
        counted = token_counts.CountedText(text, own)
        for _ in range(4):
            start, removed, added = draw.randrange(len(text) + 2), draw.randrange(6), "".join(draw.choice(parts) for _ in range(draw.randrange(4)))
            text = text[:start] + added + text[start + removed :]
            counted.edit(start, removed, added)
            assert (counted.n_tokens, counted.n_chars) == (len(own.encode_plain(text)), len(text))


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert near_dedup.near_duplicates(none).count() == quality.judge_documents(none).count() == 0
    assert packing.pack_documents(none, WORDS, 2).count() == bpe.encode_documents(none, BYTES).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
