"""Words and columns shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Python's ``bytes.split()`` cuts at exactly
these six characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The optimizer may copy a column's expression to every place that refers to
    it, and inside a lambda it would then run for every element.
    """
    return F.transform(F.array(value), use)[0]


def fold(doc_id: Column, folds: int) -> Column:
    """A row's fold by the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string")) % folds
