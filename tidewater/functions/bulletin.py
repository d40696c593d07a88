"""Marine forecast text rules, as native column expressions.

A forecast item has up to three lines: weather (L0), visibility (L1) and
wind and waves (L2), in Vietnamese. The rules are literal and case-sensitive
on purpose: they reproduce the established field extraction, including its
blind spots (``có mưa`` is not rain, ``10 km`` with a space is no visibility).
Digits are ASCII only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import ustrip

# Yes and no as written in the records.
YES, NO = "Có", "Không"
# Phrases the rules look for: rain present, whirlwind, force level, wind, western part.
RAIN = "Có mưa"
WHIRLWIND = "lốc xoáy"
LEVEL = "cấp"
WIND = "Gió"
WEST = "Phía Tây"

# Force level: "cấp N" or "cấp N-M".
LEVEL_PATTERN = r"cấp ([0-9]+(?:-[0-9]+)?)"
# Visibility: "Trên Nkm" (over N km).
VISIBILITY_PATTERN = r"Trên ([0-9]+)km"
# Visibility in rain: "giảm xuống N-Mkm" (falling to N-M km).
RAIN_VISIBILITY_PATTERN = r"giảm xuống ([0-9]+(?:-[0-9]+)?)km"
# Wave height: "Sóng cao d,d - d,dm" (waves d,d to d,d m), single digits, optional spaces.
WAVE_PATTERN = r"(?U)Sóng cao ([0-9],[0-9]\s*-\s*[0-9],[0-9])m"


def clean_lines(raw_lines) -> Column:
    """Strip every line (Unicode white space) and drop the empty ones, keeping order."""
    stripped = F.transform(raw_lines, lambda x: ustrip(x))
    return F.filter(stripped, lambda x: x != F.lit(""))


def line(lines, i: int) -> Column:
    """Line ``i``, or ``""`` when absent."""
    return F.coalesce(F.get(lines, i), F.lit(""))


def yes_if(c: Column, phrase: str) -> Column:
    return F.when(c.contains(phrase), F.lit(YES)).otherwise(F.lit(NO))


def rain(l0: Column) -> Column:
    return yes_if(l0, RAIN)


def whirlwind(l0: Column) -> Column:
    return yes_if(l0, WHIRLWIND)


def strong_gust(l0: Column, derive: bool = False) -> Column:
    """Always ``Không`` unless ``derive`` asks to look for ``gió giật`` (gusts)."""
    return yes_if(l0, "gió giật") if derive else F.lit(NO)


def gust_level(l0: Column) -> Column:
    return F.regexp_extract(l0, LEVEL_PATTERN, 1)


def visibility(l1: Column) -> Column:
    return F.regexp_extract(l1, VISIBILITY_PATTERN, 1)


def visibility_in_rain(l1: Column) -> Column:
    return F.regexp_extract(l1, RAIN_VISIBILITY_PATTERN, 1)


def _before_level(l2: Column) -> Column:
    return F.substring_index(l2, LEVEL, 1)


def wind_direction(l2: Column) -> Column:
    has_level = l2.contains(LEVEL)
    return (F.when(l2.contains(WIND) & has_level, ustrip(F.replace(_before_level(l2), F.lit(WIND), F.lit(""))))
            .when(l2.contains(WIND), F.lit(""))
            .when(l2.contains(WEST) & has_level, ustrip(_before_level(l2)))
            .otherwise(F.lit("")))


def wind_level(l2: Column) -> Column:
    applies = l2.contains(LEVEL) & (l2.contains(WIND) | l2.contains(WEST))
    return F.when(applies, F.regexp_extract(l2, LEVEL_PATTERN, 1)).otherwise(F.lit(""))


def wave_height(l2: Column) -> Column:
    return F.regexp_extract(l2, WAVE_PATTERN, 1)


# A range "A-B" (spaces allowed around the dash) or a single number; decimal comma allowed.
RANGE_PATTERN = r"^\s*([0-9]+(?:[.,][0-9]+)?)\s*(?:-\s*([0-9]+(?:[.,][0-9]+)?))?\s*$"


def range_bounds(text: Column) -> tuple[Column, Column]:
    """Low and high numeric bounds of a range text; ``""`` or other text gives NULLs."""
    ok = text.rlike(RANGE_PATTERN)
    low = F.regexp_replace(F.regexp_extract(text, RANGE_PATTERN, 1), ",", ".")
    high = F.regexp_replace(F.regexp_extract(text, RANGE_PATTERN, 2), ",", ".")
    low_v = F.when(ok, low.try_cast("double"))
    high_v = F.when(ok, F.when(high != "", high.try_cast("double")).otherwise(low.try_cast("double")))
    return low_v, high_v
