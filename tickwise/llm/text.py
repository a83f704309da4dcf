"""Column helpers for text: words, lines, and values bound once inside a row."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import checkpoint_root, saved

__all__ = ["WORD_SPACE", "bound", "characters_of", "fields", "saved", "stored", "words"]

#: Characters that separate words: space and U+0009 to U+000D.
WORD_SPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The text's words, in order; NULL and empty texts have none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WORD_SPACE[1:], " " * (len(WORD_SPACE) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def characters_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def fields(row: str, names: list[str], *replaced: str) -> list[Column]:
    """The fields of the struct column ``row``, without those that new columns replace.

    Operators that return all columns of their input carry these in one struct, so
    that no name can clash with a column of their own.
    """
    return [F.col(row).getField(n).alias(n) for n in names if n not in replaced]


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda the optimizer would otherwise repeat an outer expression
    for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    Spark then knows its size, and broadcasts it in a join only if it is small.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
