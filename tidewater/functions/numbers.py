"""Lenient and strict number parsing of text columns.

Downloads carry numbers as text with junk mixed in (``n/a``, ``...``,
``12,5``, ``-``). A lenient number is decimal or scientific text, surrounding
white space ignored; ``NaN`` reads as NaN and any other text as NULL.

Spark's own cast is wider (it also takes ``1d``, hex floats and
``Infinity``), so the text must consist of digits, signs, points, exponent
letters and white space only before ``try_cast`` parses it; ``try_cast``
trims surrounding white space, rejects malformed arrangements of those
characters and keeps the expression safe when ANSI mode is on. The check is a
single character translation: these expressions are inlined by Catalyst into
every filter and projection that uses them, and small expressions keep the
generated code of a stage small enough to be compiled by the JIT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of decimal or scientific notation, and of integers (ASCII digits only).
DECIMAL_CHARS = "0123456789+-.eE"
INTEGER_CHARS = "0123456789+-"
# White space that may surround a number (the cast trims it).
NUMBER_SPACE = "\t\n\x0b\x0c\r "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only(raw: Column, chars: str) -> Column:
    return F.length(F.translate(raw, chars + NUMBER_SPACE, "")) == 0


def is_number(c) -> Column:
    """True when the text is a decimal or scientific number (not NaN); NULL stays NULL."""
    raw = _col(c)
    return F.when(raw.isNotNull(), F.coalesce(_only(raw, DECIMAL_CHARS) & raw.try_cast("double").isNotNull(),
                                              F.lit(False)))


def lenient_double(c) -> Column:
    """Text to DOUBLE: numbers parse, ``NaN`` is NaN, everything else NULL."""
    raw = _col(c)
    return (F.when(_only(raw, DECIMAL_CHARS), raw.try_cast("double"))
            .when(F.trim(raw, F.lit(NUMBER_SPACE)) == F.lit("NaN"), F.lit(float("nan"))))


def lenient_float(c) -> Column:
    """Text to FLOAT, rounded to the nearest 32-bit value; beyond range is infinity."""
    return lenient_double(c).cast("float")


def strict_int(c) -> Column:
    """Text to INT only when it spells an integer (``2004.0`` gives NULL)."""
    raw = _col(c)
    return F.when(_only(raw, INTEGER_CHARS), raw.try_cast("int"))


def flag_is_good(c, good: float = 1.0) -> Column:
    """A quality flag passes when it reads as a number equal to ``good``; NULL fails."""
    return F.coalesce(lenient_double(c) == F.lit(good), F.lit(False))
