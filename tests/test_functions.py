"""Column functions on built values, with Spark's ANSI mode on."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tidewater.functions import (canonical_code, lenient_double, parse_time, path_basename,
                                 strict_int, ustrip)


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ansi_mode_is_on(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_lenient_numbers(spark):
    values = [" 12 ", "1.2e3", "NaN", "n/a", "...", "-", "", "12,5", "1d", "0x1p3", "Infinity", None, "+.5", "7."]
    got = _one(spark, values, lenient_double)
    assert got[:2] == [12.0, 1200.0]
    assert math.isnan(got[2])
    assert got[3:12] == [None] * 9
    assert got[12:] == [0.5, 7.0]


def test_strict_integers(spark):
    assert _one(spark, ["2004", " 2004 ", "2004.0", "x", None], strict_int) == [2004, 2004, None, None, None]


def test_times_parse_per_value(spark):
    got = _one(spark, ["2025-04-01", "2025-04-01 10:20:30", "never", None, "2025-13-01"], parse_time)
    assert got == [dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 1, 10, 20, 30), None, None, None]


def test_unicode_strip_and_paths(spark):
    assert _one(spark, ["\t a  ", None], ustrip) == ["a", None]
    assert _one(spark, ["/x/y/file.csv", "/x/y/", "file.csv"], path_basename) == ["file.csv", "y", "file.csv"]


def test_canonical_codes(spark):
    got = _one(spark, ["b'07K3Q   '", " 07k3q", "07K3Q", "b'x"], canonical_code)
    assert got == ["07k3q", "07k3q", "07k3q", "b'x"]
