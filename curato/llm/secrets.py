"""Find secrets in texts, with DataFrame functions only.

Three patterns find assignments, access keys and long hexadecimal strings. Other
long strings are judged by two character Markov models, one of random strings
and one of ordinary identifiers: a string is a secret if the log-likelihood
ratio of its character pairs passes a threshold. The models are counted from
labelled samples and become one small table of ratios.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Per kind: pattern, the group whose length counts, and its least length.
PATTERNS = {"assign": (ASSIGN, 2, 6), "access": ("AKIA[A-Z0-9]{16,}", 0, 20), "hex": ("[0-9a-f]{24,}", 0, 24)}

LETTERS = "[A-Za-z0-9+/_=-]"
#: Long strings, from where they begin. Beyond 64 characters they are judged in parts, the last up to 83 characters long.
CANDIDATE = f"(?:\\G|(?<!{LETTERS})){LETTERS}{{20,64}}+(?:{LETTERS}{{1,19}}(?!{LETTERS}))?"
KINDS = [*PATTERNS, "random"]
SAMPLE_DOCUMENTS = 500
#: Random strings must be this much likelier, as a natural logarithm.
MIN_RATIO = 12.0
CODES = 128
#: Matches that are placed together.
RUN_MATCHES = 128


def labelled_samples(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings with ``is_random``: long words of at most ``n_documents`` documents, and digests written in usual alphabets."""
    key = F.xxhash64(id_column)
    ids = [row[0] for row in docs.select(id_column).where(F.col(id_column).isNotNull()).orderBy(key, id_column).limit(n_documents).collect()]
    words = docs.where(F.col(id_column).isin(ids)).select(F.explode(F.regexp_extract_all(text_column, F.lit("[A-Za-z_-]{6,}"), F.lit(0))).alias("string")).distinct()
    digest = F.sha2(F.col("id").cast("string"), 256)
    alphabets = [F.base64(F.unhex(digest)), digest, F.upper(F.translate(F.base64(F.unhex(digest)), "+/=", "27"))]
    digests = docs.sparkSession.range(3000).select(F.explode(F.array(*alphabets)).alias("string"))
    return words.withColumn("is_random", F.lit(False)).union(digests.withColumn("is_random", F.lit(True)))


def _pair(string: Column, i: Column) -> Column:
    return F.ascii(F.substring(string, i, 1)) * CODES + F.ascii(F.substring(string, i + 1, 1))


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, by ``first code * 128 + second code``.

    ``samples`` has the columns string and is_random. Pairs count once more than
    seen, so pairs and tables without rows are no evidence.
    """
    pairs = samples.where(F.length("string") > 1).select("is_random", F.explode(F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: _pair(F.col("string"), i))).alias("pair"))
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.where(F.col("pair") < CODES * CODES).groupBy("is_random", "pair").count().collect()}
    alphabet = 67
    out = [0.0] * (CODES * CODES)
    totals = {(kind, a): sum(counts.get((kind, a * CODES + b), 0) for b in range(CODES)) for kind in (True, False) for a in range(CODES)}
    for pair in range(CODES * CODES):
        random, ordinary = ((counts.get((kind, pair), 0) + 1) / (totals[kind, pair // CODES] + alphabet) for kind in (True, False))
        out[pair] = round(math.log(random / ordinary), 4)
    return out


def _worth_a_look(text: Column) -> dict[str, Column]:
    """Cheap conditions, by kind, that every text with a match of full length meets."""
    small = F.lower(text)
    words = [small.contains(word) for word in ("passw", "secret", "token", "apikey", "api_key")]
    return {
        "assign": reduce(Column.__or__, words),
        "access": text.contains("AKIA"),
        "hex": text.rlike("(?<![0-9a-f])[0-9a-f]{24}"),
        "random": text.rlike(f"(?<!{LETTERS}){LETTERS}{{20}}"),
    }


def _placed(text: Column, pattern: str, group: int, least: int) -> Column:
    """Matches in order, as structs of start, end and the group's text of ``least`` characters or more; positions count code points from 0."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), counted.alias("counted"))
    # Adding to an array copies it, so places are counted within short runs of matches, then the runs are put one after another.
    n_runs = F.ceil(F.size(steps) / RUN_MATCHES).cast("int")
    runs = F.transform(F.sequence(F.lit(0), n_runs - 1), lambda i: F.slice(steps, i * RUN_MATCHES + 1, RUN_MATCHES))
    spans = "array<struct<start:int,end:int,string:string>>"

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.coalesce(F.length(step["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), step["counted"].alias("string"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    placed = F.transform(runs, lambda run: F.aggregate(run, F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")), add))

    def shift(state: Column, run: Column) -> Column:
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    starts = F.aggregate(placed, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), shift, lambda state: state["starts"])
    moved = F.transform(
        F.arrays_zip(placed.alias("run"), starts.alias("start")),
        lambda x: F.transform(x["run"]["spans"], lambda s: F.struct((s["start"] + x["start"]).alias("start"), (s["end"] + x["start"]).alias("end"), s["string"].alias("string"))),
    )
    return F.filter(F.flatten(moved), lambda s: F.length(s["string"]) >= least)


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """All secrets of a text: an array of (start, rank, end, kind), sorted. Kinds may overlap; a null text has none."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    found, likely = [], _worth_a_look(text)
    for kind, (pattern, group, least) in PATTERNS.items():
        found.append(F.when(likely[kind], _named(_placed(text, pattern, group, least), kind)).otherwise(none))
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def ratio(string: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0), lambda total, i: total + F.get(table, _pair(string, i)))

    random = F.filter(_placed(text, CANDIDATE, 0, 20), lambda s: ratio(s["string"]) >= MIN_RATIO)
    found.append(F.when(likely["random"], _named(random, "random")).otherwise(none))
    return F.array_sort(F.concat(*found))


def scan_secrets(docs: DataFrame, ratios: list[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, the text (null: empty) and its ``secrets`` as of ``secret_spans``.

    Null and repeated ids are scanned like any other; other columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column), text.alias("text")).withColumn("secrets", secret_spans(F.col("text"), ratios))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each secret, or run of overlapping secrets, replaced by a mark."""

    def add(state: Column, s: Column) -> Column:
        fresh = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        out = F.when(s["start"] >= state["at"], fresh).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(secrets, start, add, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)
