"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The text's words: runs of characters other than ASCII white space."""
    blanks = " " * (len(WHITESPACE) - 1)
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), WHITESPACE[1:], blanks), " "), "")


def sha256_of(text: Column) -> Column:
    """Lowercase hex digest of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
