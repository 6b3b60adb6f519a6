"""Render conversations as training text that can be read back exactly.

Every turn is rendered, parsed again with the template's grammar and compared
with its source; content that the grammar would misread is escaped until the
recovered turn is identical.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Neither role nor text may hold "<|", with which every control string begins.
TURN = re.compile(r"<\|im_start\|>([^<\n]*(?:<(?!\|)[^<\n]*)*)\n"
                  r"([^<]*(?:<(?!\|)[^<]*)*)<\|im_end\|>\n")
FORMATTED = "conv_id bigint, turn bigint, formatted string, loss_start int, loss_end int"


def escape(text: str) -> str:
    """One more backslash between ``<`` and ``|``, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """Turns of a formatted text, or None if it is not a sequence of turns."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            return None
        turns.append((plain_role(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def render(role: str, text: str) -> tuple[str, int]:
    """The formatted turn, and where its text begins."""
    for head, body in ((role, text), (safe_role(role), text), (safe_role(role), escape(text))):
        formatted = f"{START}{head}\n{body}{END}\n"
        if parse(formatted) == [(role, text)]:
            return formatted, len(START) + len(head) + 1
    raise ValueError("a turn cannot be rendered reversibly")


def safe_role(role: str) -> str:
    """A role on one line, without control strings."""
    return role.replace("\\", "\\\\").replace("\n", "\\n").replace("<|", "<\\|")


def plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_end`` for every row.

    A conversation's text is its ``formatted`` column in the order of turns.
    ``loss_start`` to ``loss_end`` are the characters to learn from: the text
    of turns of ``trained_role``, nothing in others. A null role or text is
    empty. Each row stands alone, so a conversation may have any length.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist()):
                formatted, begin = render(role or "", text or "")
                rows.append((formatted, begin, len(formatted) - len(END) - 1 if role == trained_role else begin))
            formatted, begin, end = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(formatted, pa.string()),
                 pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role",
                                "text").mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, recovered from its formatted text alone.

    Turns are read in order of ``turn``; equal turn numbers go by their text.
    Digests are updated row by row, so a conversation is never held whole.
    """
    def run(batches):
        current, held = None, None

        def result():
            turns, n, loss, loss_chars, chars = held
            return pa.RecordBatch.from_pylist([{
                "conv_id": current, "n_turns": n, "turns_sha256": turns.hexdigest(),
                "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}])

        for batch in batches:
            for conv, formatted, begin, end in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "formatted", "loss_start", "loss_end"))):
                if held is None or conv != current:
                    if held is not None:
                        yield result()
                    current, held = conv, [hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, text in parse(formatted):
                    held[0].update(f"{role}\n{text}\n".encode())
                    held[1] += 1
                learned = unescape(formatted[begin:end])
                held[2].update(learned.encode())
                held[3] += len(learned)
                held[4] += len(formatted)
        if held is not None:
            yield result()

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint"))


def format_report(conversations: DataFrame) -> DataFrame:
    """Format all conversations and return what their formatted text gives back."""
    return read_back(format_turns(conversations))
