"""Training text from conversation logs.

A log holds events: whole messages, streamed deltas, edits and regenerations.
They are partitioned by conversation, sorted by sequence number and folded into
the final messages, which are then rendered with a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.groups import runs

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"

# Strings that steer this template or common chat models.  Inside a text each
# gets one backslash after its first character, and reading takes one away, so
# no text can pass for a control string and none is changed for good.
_CONTROL = r"(\||/?s>|/?INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)

EVENT_COLUMNS = ("conv_id", "seq", "kind", "role", "text", "target")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def fold(events: Iterator[dict]) -> list[tuple[str, str]]:
    """Final ``(role, text)`` messages of one conversation's ordered events.

    * ``message`` (or a null kind) adds a message.
    * ``delta`` appends its text to the last message, or starts one if there is
      none or the event names another role.
    * ``edit`` replaces the text of the message whose ``seq`` is ``target``
      (the last one if null; nothing if unknown) and drops what followed.
    * ``regenerate`` drops the last assistant message and what followed it.

    Null roles and texts are empty.  An unknown kind raises ``ValueError``.
    """
    messages: list[list] = []  # [seq, role, pieces of text]
    for event in events:
        kind, role, text = event["kind"] or "message", event["role"], event["text"] or ""
        if kind == "message" or kind == "delta" and (not messages or role not in (None, messages[-1][1])):
            messages.append([event["seq"], role or "", [text]])
        elif kind == "delta":
            messages[-1][2].append(text)
        elif kind == "edit":
            wanted = [i for i, m in enumerate(messages) if event["target"] in (None, m[0])]
            if wanted:
                messages[wanted[-1]][2] = [text]
                del messages[wanted[-1] + 1:]
        elif kind == "regenerate":
            answers = [i for i, m in enumerate(messages) if m[1] == "assistant"]
            if answers:
                del messages[answers[-1]:]
        else:
            raise ValueError(f"unknown event kind: {kind}")
    return [(role, "".join(pieces)) for _, role, pieces in messages]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted conversation and the spans (code points) of its assistant texts."""
    out, spans, at = [], [], 0
    for role, text in messages:
        head, body = TURN + escape(role) + BODY, escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The messages that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for log in runs(batches, "conv_id"):
        formatted, spans = render(fold(log.to_pylist()))
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": log.column("conv_id")[0].as_py(), "formatted": formatted, "loss_spans": spans}],
            pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                       ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``,
    the parts of it that a model learns to write.

    ``events`` has a non-null ``conv_id`` (long), ``seq``, ``role`` and
    ``text``, and may have ``kind`` and ``target`` (see ``fold``); other columns
    are ignored.  Events of the same ``seq`` are ordered by role and text, nulls
    first; repeated rows count as often as they occur.  A task holds one
    conversation at a time.
    """
    have = set(events.columns)
    types = {"kind": "string", "target": "long"}
    log = events.select(*[F.col(c) if c in have else F.lit(None).cast(types[c]).alias(c) for c in EVENT_COLUMNS])
    return log.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text") \
        .mapInArrow(_format, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text = row["formatted"]
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in row["loss_spans"])
            rows.append({
                "conv_id": row["conv_id"], "n_turns": len(turns),
                "turns_sha256": sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": sha256(loss.encode()).hexdigest(),
                "formatted_chars": len(text)})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, read back from their text:
    ``n_turns``, ``turns_sha256`` (role, newline, text, newline per turn),
    ``loss_chars`` and ``loss_sha256`` (all text under the loss spans) and
    ``formatted_chars``."""
    return formatted.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                            "loss_sha256 string, formatted_chars long")
