"""Format chat turns as text with loss flags, and read them back.

A template declares the control strings, which roles are trained on, and a
finite-state machine of allowed turn orders. Control strings inside a turn's text
are escaped, so the formatted text always splits into the same turns again.
Conversations stream through the tasks in turn order: one of any length needs no
more memory than its longest turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written: ``head``, role label, ``sep``, text, ``end``.

    ``labels`` names the known roles; another role is written as ``=`` and its own
    name. ``order`` maps a state to the states that each role leads to; ``final``
    states may end a conversation.
    """

    head: str = "### "
    sep: str = ": "
    end: str = " </turn>\n"
    labels: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    trained: frozenset[str] = frozenset({"assistant"})
    order: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final: frozenset[str] = frozenset({"answered"})

    def escape(self, text: str) -> str:
        """Break up every control string with a backslash; backslashes are doubled.

        So are strings that would only be complete with the end mark after the text. A
        ``sep`` of that kind may stay, since it only counts after a role.
        """
        text = text.replace("\\", "\\\\")
        for mark in (self.head, self.sep, self.end.strip()):
            text = text.replace(mark, f"{mark[0]}\\{mark[1:]}")
        for n in range(2, len(self.head)):
            if text.endswith(self.head[:n]) and self.end.startswith(self.head[n:]):
                return f"{text[: 1 - n]}\\{text[1 - n :]}"
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> tuple[str, str, str]:
        """Opening, escaped text and end of a turn; only the middle part can bear loss."""
        label = self.labels.get(role) or "=" + self.escape(role)
        return f"{self.head}{label}{self.sep}", self.escape(text), self.end

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        label, text = turn.removeprefix(self.head).removesuffix(self.end).split(self.sep, 1)
        known = {v: k for k, v in self.labels.items()}
        return known[label] if label in known else self.unescape(label[1:]), self.unescape(text)


def _streamed(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Each conversation's rows together and in order, in one task."""
    return rows.repartition(F.col(key)).sortWithinPartitions(key, *order)


def format_turns(
    turns: DataFrame, template: Template = Template(), key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Three text segments for each turn, each with its loss flag.

    Columns: ``key``, ``place`` (segments in order, from 0), ``segment``, ``loss``,
    ``in_order`` (the turn order was allowed up to here) and ``may_end`` (a conversation
    may end here). Turns that break the
    order are still written. NULL texts and roles count as empty; rows of the same
    turn number follow each other by role and text. A NULL ``key`` is a conversation
    of its own.
    """
    rows = turns.select(
        F.col(key).cast("string").alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, place = object(), None, 0
        for b in batches:
            out = []
            for k, r, t in zip(b["key"], b["role"], b["text"]):
                if k != current:
                    current, state, place = k, "start", 0
                state = template.order.get(state, {}).get(r)
                for i, segment in enumerate(template.segments(r, t)):
                    out.append((k, place + i, segment, i == 1 and r in template.trained, state is not None, state in template.final))
                place += 3
            yield pd.DataFrame(out, columns=[key, "place", "segment", "loss", "in_order", "may_end"])

    written = _streamed(rows, "key", ["turn", "role", "text"]).mapInPandas(
        write, f"`{key}` string, place long, segment string, loss boolean, in_order boolean, may_end boolean"
    )
    return written.withColumn(key, F.col(key).cast(turns.schema[key].dataType))


def read_formatted(segments: DataFrame, template: Template = Template(), key: str = "conv_id") -> DataFrame:
    """One row per conversation, read back from its formatted text.

    ``turns_sha256`` covers role, newline, text, newline of each turn, and
    ``loss_sha256`` the unescaped text under the loss mask. ``well_formed`` tells whether the
    order of turns was allowed throughout and the last one may end a conversation.
    """
    columns = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "well_formed"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, rest = object(), None, ""

        def row() -> tuple:
            n, turns, chars, loss, formatted, well_formed = state
            return current, n, turns.hexdigest(), chars, loss.hexdigest(), formatted, well_formed

        for b in batches:
            out = []
            for k, segment, trained, may_end in zip(b["key"], b["segment"], b["loss"], b["may_end"]):
                if k != current:
                    if state:
                        out.append(row())
                    current, state, rest = k, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, False], ""
                rest += segment
                state[4] += len(segment)
                state[5] = may_end
                if trained:
                    plain = template.unescape(segment)
                    state[2] += len(plain)
                    state[3].update(plain.encode())
                if rest.endswith(template.end):
                    role, text = template.read(rest)
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                    rest = ""
            yield pd.DataFrame(out, columns=columns)
        if state:
            yield pd.DataFrame([row()], columns=columns)

    rows = segments.select(F.col(key).cast("string").alias("key"), "place", "segment", "loss", "may_end")
    found = _streamed(rows, "key", ["place"]).mapInPandas(
        read, f"`{key}` string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, well_formed boolean"
    )
    return found.withColumn(key, F.col(key).cast(segments.schema[key].dataType))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report what their formatted text holds."""
    return read_formatted(format_turns(turns))
