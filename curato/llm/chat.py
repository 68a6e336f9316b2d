r"""Rebuild conversations from event logs and format them for training.

A log holds events: ``message`` opens a message, ``delta`` adds to it, ``edit``
replaces what it says so far and ``regenerate`` empties it for the deltas that
follow. Events belong to a turn and are folded in the order of turn and
sequence number, so a task holds one message at a time, however long the
conversation is.

A message is written as ``### Role: text</turn>`` and a line break. In roles and
texts a backslash goes before each ``\``, ``#``, ``<`` and ``:`` that could be
taken for a part of this frame, and reading takes it away again. The loss mask
covers what assistants say.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.batches import MAX_ROWS, small_batches

MESSAGE = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.)*+)</turn>\n", re.DOTALL)
FORMATTED = {"conv_id": pa.int64(), "position": pa.int64(), "formatted": pa.string(), "loss_start": pa.int64(), "loss_length": pa.int64()}
SUMMARY = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the frame, and where its loss mask starts and how long it is, in code points."""
    head = f"### {re.sub(r'[\\:]', r'\\\g<0>', role)}: "
    body = re.sub(r"[\\#<]", r"\\\g<0>", text)
    return f"{head}{body}</turn>\n", len(head), len(body) if role == "assistant" else 0


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a message in the frame."""
    found = MESSAGE.fullmatch(formatted)
    return _unescape(found[1]), _unescape(found[2])


def _fold(events: Iterator[dict]) -> Iterator[tuple]:
    """Formatted messages of sorted events."""
    place, position, role, parts = None, 0, "", None
    for event in events:
        here = (event["conv_id"], event["turn"])
        if parts is not None and (here != place or event["kind"] == "message"):
            yield place[0], position, *render(role, "".join(parts))
            position, parts = position + 1, None
        if place is None or here[0] != place[0]:
            position = 0
        place = here
        if parts is None:
            role, parts = event["role"] or "", []
        if event["kind"] in ("edit", "regenerate"):
            parts = []
        if event["kind"] != "regenerate":
            parts.append(event["text"] or "")
    if parts is not None:
        yield place[0], position, *render(role, "".join(parts))


def _in_batches(rows: Iterator[tuple], columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(waiting) >= MAX_ROWS or size > 8_000_000:
            yield _batch(waiting, columns)
            waiting, size = [], 0
    yield _batch(waiting, columns)


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = list(zip(*rows, strict=True)) or [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, columns.values(), strict=True)], list(columns))


def _schema(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in columns.items())


def message_events(conversations: DataFrame) -> DataFrame:
    """Finished messages (conv_id, turn, role, text) as events."""
    return conversations.select("conv_id", "turn", F.lit(0).cast("long").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per message: conv_id, position, formatted, loss_start and loss_length within it.

    Events have conv_id, turn, seq, kind, role and text; other columns are
    ignored. Null texts and roles are empty. Ties in turn and seq are ordered by
    kind, role and text, so repeated rows are messages of their own. A turn whose
    first event doesn't open a message is opened by it. Rows with a null conv_id
    are one conversation.
    """
    columns = ["conv_id", "turn", "seq", "kind", "role", "text"]
    ordered = events.select(F.col("conv_id").cast("long").alias("conv_id"), *columns[1:]).repartition("conv_id").sortWithinPartitions(*columns)
    return ordered.mapInArrow(lambda batches: _in_batches(_fold(row for b in small_batches(batches) for row in b.to_pylist()), FORMATTED), _schema(FORMATTED))


def _summaries(rows: Iterator[dict]) -> Iterator[tuple]:
    started, name = False, None
    for row in rows:
        if not started or row["conv_id"] != name:
            if started:
                yield name, n, turns.hexdigest(), lost, loss.hexdigest(), size
            started, name, n, lost, size = True, row["conv_id"], 0, 0, 0
            turns, loss = hashlib.sha256(), hashlib.sha256()
        role, text = parse(row["formatted"])
        turns.update(f"{role}\n{text}\n".encode())
        masked = _unescape(row["formatted"][row["loss_start"] :][: row["loss_length"]])
        loss.update(masked.encode())
        n, lost, size = n + 1, lost + len(masked), size + len(row["formatted"])
    if started:
        yield name, n, turns.hexdigest(), lost, loss.hexdigest(), size


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss mask, read from the formatted messages."""
    ordered = formatted.select(*FORMATTED).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(lambda batches: _in_batches(_summaries(row for b in small_batches(batches) for row in b.to_pylist()), SUMMARY), _schema(SUMMARY))
