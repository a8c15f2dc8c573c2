"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what a chat service recorded, by conversation and sequence number:

- ``start``: a message begins, with its role
- ``delta``: more text for it
- ``edit``: its whole text is replaced
- ``regenerate``: its text is dropped and will be streamed again

Each conversation's events are folded in order into its final messages. Rendering marks
every turn as ``<s>role``, a line feed, the text and ``</s>``. Control strings inside
texts get a backslash after their first character, which reading takes out again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
_PLAIN = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")  # control strings, and escaped ones
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def fold(events: Iterable[tuple[int | None, str | None, str | None, str | None]]) -> list[tuple[str, str]]:
    """Final (role, text) of each message, from its events (message, kind, role, text) in order.

    Messages stay in the order in which they started. An event for a message that has
    not started starts it. Null roles and texts count as empty; unknown kinds change nothing.
    """
    messages: dict[int | None, tuple[list[str], list[str]]] = {}
    for message, kind, role, text in events:
        name, parts = messages.setdefault(message, ([""], []))
        if kind == "start":
            name[0] = role or ""
        elif kind == "delta":
            parts.append(text or "")
        elif kind in ("edit", "regenerate"):
            parts[:] = [text or ""] if kind == "edit" else []
    return [(name[0], "".join(parts)) for name, parts in messages.values()]


def render(messages: list[tuple[str, str]], learned_role: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and the spans of it that count for the loss: the texts of one role."""
    out, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{BEGIN}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n", escape(text)
        if role == learned_role:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(json.loads(f'"{unescape(role)}"', strict=False), unescape(text)) for role, text in _TURN.findall(formatted)]


def learned_text(formatted: str, spans: Iterable[dict[str, int]]) -> str:
    """All text under the loss mask as it was before formatting."""
    return "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)


FORMATTED = "conv_id bigint, n_events bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"


def format_conversations(events: DataFrame) -> DataFrame:
    """One formatted conversation for each conv_id of ``events``.

    ``events`` has ``conv_id, seq, message, kind, role, text``. Events with the same
    number are taken by message, kind and text, so that reruns agree. Other columns are ignored. A task
    holds one conversation at a time, which is also one row of the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("conv_id", "message", "kind", "role", "text"))))
        out, size = [], 0
        schema = pa.schema([("conv_id", pa.int64()), ("n_events", pa.int64()), ("formatted", pa.string()),
                            ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            seen = [0]

            def counted(own=own, seen=seen):
                for row in own:
                    seen[0] += 1
                    yield row[1:]

            formatted, spans = render(fold(counted()))
            out.append({"conv_id": conv_id, "n_events": seen[0], "formatted": formatted, "loss_spans": spans})
            size += len(formatted)
            if size > 4_000_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    log = events.select(F.col("conv_id").cast("bigint").alias("conv_id"), "seq", F.col("message").cast("bigint").alias("message"), "kind", "role", "text")
    by_conversation = log.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message", "kind", "text")
    return by_conversation.select("conv_id", "message", "kind", "role", "text").mapInArrow(run, FORMATTED)
