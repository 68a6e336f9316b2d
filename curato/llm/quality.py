"""Quality rules for documents, with limits that depend on their host.

Every text is measured whole. Texts that are too short or mostly repeat
themselves fail outright. Two more measures, symbols per word and the share of
repeated lines, have a normal and a strict limit. Per host, the share of
documents that fail outright or are beyond a strict limit is estimated and shrunk
towards the corpus by a beta prior fitted to all hosts, so that a host with three
documents isn't judged by them alone. Hosts whose share is above the mean of that
prior by more than chance explains get the strict limits, all others the normal
ones. Of the documents that don't fail outright, those within the strict limits
are therefore kept on any host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from curato.llm.shingles import windows
from curato.sources.raw import quoted
from curato.sources.storage import materialize

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: The normal limit lies midway between the symbols of documents labelled good and bad.
STRICT_SYMBOLS, MAX_SYMBOLS = 0.1, 0.18
STRICT_DUP_LINES, MAX_DUP_LINES = 0.3, 0.6
#: Standard deviations of its estimate by which the share of a worse host is above the mean.
WORSE_BY = 2


def measure(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text: words and their characters, symbols, lines with words, repeated ones, words in repeated three-word runs."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) >= 4:
        runs = windows(words, 3)
        _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
        twice = count[which] > 1
        if twice.any():
            covered = np.zeros(len(words), bool)
            for i in range(3):
                covered[i : i + len(twice)] |= twice
            repeated = int(covered.sum())
    n_space = len(data) - sum(map(len, words))
    return len(words), len(text or "") - n_space, len(data) - len(data.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _measures(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(text.as_py()) for text in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([*map(pa.array, rows.T)], COUNTS)


def host_shares(measured: DataFrame) -> DataFrame:
    """Share of failing documents per host, shrunk by a beta prior fitted to all hosts by moments, and whether the host is ``worse`` than the prior's mean."""
    failed = F.col("base_failed") | F.col("beyond_strict")
    hosts = measured.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(failed.cast("long")).alias("failed"))
    share = F.col("failed") / F.col("n")
    fit = hosts.agg(F.avg(share), F.var_pop(share), F.avg(1 / F.col("n"))).first()
    mean = fit[0] or 0
    noise = mean * (1 - mean) * (fit[2] or 0)
    spread = max((fit[1] or 0) - noise, 1e-6)
    weight = max(mean * (1 - mean) / spread - 1, 1.0)
    shares = hosts.select("host", (F.col("n") + weight).alias("seen"), ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("host_share"))
    deviation = F.sqrt(F.col("host_share") * (1 - F.col("host_share")) / (F.col("seen") + 1))
    # written, so that Spark knows its size and need not shuffle documents by host to join it
    return materialize(shares.select("host", "host_share", (F.col("host_share") - WORSE_BY * deviation > mean).alias("worse")), "host-shares")


def _with_measures(rows: DataFrame, text: Column) -> DataFrame:
    """The columns id and host with the measures of a text, and which limits it breaks. Only the text goes to Python."""
    symbols = F.col("n_symbols") / F.greatest("n_words", F.lit(1))
    dup_lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # not deterministic, so that Spark doesn't measure once for a filter and again for its result
    measured = rows.select("id", "host", _measures.asNondeterministic()(text).alias("measures")).select("id", "host", "measures.*")
    return measured.withColumns(
        {
            "base_failed": failed,
            "beyond_strict": (symbols > STRICT_SYMBOLS) | (dup_lines > STRICT_DUP_LINES),
            "beyond_normal": (symbols > MAX_SYMBOLS) | (dup_lines > MAX_DUP_LINES),
        }
    )


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row per input row: the id, the measures, ``base_failed``, ``host_share`` and ``kept``.

    A null text has no words and fails. A null host gets the normal limits.
    Rows with null or repeated ids are judged like any other. Further columns
    are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"), F.col(text_column).alias("text"))
    measured = materialize(_with_measures(texts, F.col("text")), "measured")
    return _verdicts(measured, host_shares(measured), id_column)


def _verdicts(measured: DataFrame, shares: DataFrame, id_column: str) -> DataFrame:
    judged = measured.join(shares, "host", "left")
    kept = ~F.col("base_failed") & ~F.when(F.col("worse"), F.col("beyond_strict")).otherwise(F.col("beyond_normal"))
    return judged.select(F.col("id").alias(id_column), *COUNTS, "base_failed", "host_share", kept.alias("kept"))


def keep_good_documents(docs: DataFrame, text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns.

    Texts are measured twice, once for the hosts and once for the verdicts,
    rather than shuffled to meet their verdicts.
    """
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("id"), F.col(host_column).alias("host"))
    text = F.col("id")[text_column]
    shares = host_shares(materialize(_with_measures(rows, text).drop("id"), "measured"))
    return _verdicts(_with_measures(rows, text), shares, "row").where("kept").select("row.*")
