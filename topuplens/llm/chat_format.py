"""Chat formatting: conversations as marked-up text with a loss flag per segment.

A template declares the marks around a turn, the roles whose texts are trained on, and
the order of roles as a finite-state machine.  Marks start with ``<|``.  Inside texts,
one backslash is put between these two signs (after any that stand there), so no text
can end its turn or open another, and reading back takes one backslash out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Template:
    """Marks, trained roles and role order of a chat format."""

    opening: str = "<|{role}|>\n"
    closing: str = "<|end|>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    # state: {role: next state}; a role that a state does not list is out of order.
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })


TEMPLATE = Template()
SEGMENTS = "conv_id long, turn long, text string, loss boolean, in_order boolean"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _format(template: Template):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, turn = object(), "start", 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv_id != conversation:
                    conversation, state, turn = conv_id, "start", 0
                role = role or ""
                following = template.order.get(state, {}).get(role)
                # After a turn out of order, the role's usual state goes on.
                state = following or next((n for step in template.order.values() for r, n in step.items() if r == role), state)
                fits = following is not None
                rows += [(conv_id, turn, template.opening.format(role=escape(role)), False, fits),
                         (conv_id, turn, escape(text or ""), role in template.trained, fits),
                         (conv_id, turn, template.closing, False, fits)]
                turn += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (
                        pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()), strict=True)],
                    ["conv_id", "turn", "text", "loss", "in_order"])

    return run


def format_chats(conversations: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Segments of each conversation's formatted text: conv_id, turn, text, loss, in_order.

    Reads conv_id, turn, role and text.  Rows go by ``turn``, rows of equal turn by role
    and text, null turns first; turns are numbered anew from 0.  A null text or role is
    empty.  ``loss`` marks trained text.  ``in_order`` is false where the role may not
    follow; such turns are formatted all the same.  A conversation's segments stand
    together and in order within one partition, and memory does not grow with it.
    """
    return (conversations.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_format(template), SEGMENTS))


def _digests(template: Template):
    opening = re.compile(re.escape(template.opening).replace(r"\{role\}", "(.*?)"), re.DOTALL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        current, buffer = None, ""

        def closed() -> dict:
            return current | {k: current[k].hexdigest() for k in ("turns_sha256", "loss_sha256")}

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current["conv_id"]:
                    if current:
                        done.append(closed())
                    current = dict(zip(names, (row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True), strict=True))
                buffer += row["text"]
                current["formatted_chars"] += len(row["text"])
                current["in_order"] &= row["in_order"]
                if row["loss"]:
                    trained = unescape(row["text"])
                    current["loss_chars"] += len(trained)
                    current["loss_sha256"].update(trained.encode())
                if buffer.endswith(template.closing):
                    start = opening.match(buffer)
                    text = buffer[start.end():-len(template.closing)]
                    current["turns_sha256"].update(f"{unescape(start[1])}\n{unescape(text)}\n".encode())
                    current["n_turns"] += 1
                    buffer = ""
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if current:
            yield pa.RecordBatch.from_pylist([closed()])

    return run


def read_back(segments: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """What the formatted text of each conversation says: one row per conversation.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn), loss_chars
    and loss_sha256 (of all trained text), formatted_chars, and whether all turns are
    in_order.  ``segments`` come straight from ``format_chats``.
    """
    return segments.mapInArrow(
        _digests(template), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, in_order boolean")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read the result back; see ``read_back``."""
    return read_back(format_chats(conversations))
