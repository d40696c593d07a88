"""Text helpers: Unicode stripping, path pieces and identifier canonicalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters Python's str.strip() removes: tabs, line breaks,
# separators, the no-break spaces and the Unicode space characters.
UNICODE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
                 "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                 "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Strip surrounding white space in the Unicode sense (a character-set trim, no regex)."""
    return F.trim(_col(c), F.lit(UNICODE_SPACE))


def path_basename(c) -> Column:
    """Last segment of a slash-separated path, ignoring a trailing slash."""
    return F.substring_index(F.regexp_replace(_col(c), "/+$", ""), "/", -1)


def folder_of(c) -> Column:
    """The path up to and including its last slash."""
    return F.regexp_extract(_col(c), r"^(.*/)", 1)


def canonical_code(c, lowercase: bool = True) -> Column:
    """Canonical platform or reference code.

    Lower-case (optionally), strip white space, then unwrap a Python bytes
    literal ``b'...'`` and strip again, so ``b'9HQ7K   '``, `` 9hq7k`` and
    ``9hq7k`` all map to ``9hq7k``.
    """
    s = ustrip(F.lower(_col(c)) if lowercase else _col(c))
    wrapped = s.startswith("b'") & s.endswith("'") & (F.length(s) >= 3)
    return F.when(wrapped, ustrip(F.substring(s, 3, F.length(s) - 3))).otherwise(s)
