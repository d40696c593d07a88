"""Previous-row lookups and running counts along time, split for hot keys.

A window partitioned only by platform sends all of a platform's rows to one
task; with one platform holding a large share of the data that task becomes
the bottleneck. Here the window is partitioned by (key, time bucket), and
the first row of each bucket gets its predecessor from the last row of the
key's previous bucket, found from one summary row per bucket. Results are
identical to the single-window form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_micros


def _bucket(order_col: str, bucket_seconds: int) -> Column:
    return F.floor(epoch_micros(order_col) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def with_previous(df: DataFrame, keys: list[str], order_col: str, values: list[str],
                  bucket_seconds: int = 3600, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order_col>`` and ``prev_<value>`` from the previous row of the same key.

    Rows must be unique per (key, order_col). The first row of a key gets NULLs.
    """
    carried = [order_col] + values
    staged = df.withColumn("_b", _bucket(order_col, bucket_seconds))
    inner = Window.partitionBy(*keys, "_b").orderBy(order_col)
    for c in carried:
        staged = staged.withColumn(prefix + c, F.lag(c).over(inner))
    tails = staged.groupBy(*keys, "_b").agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order_col)).alias("_tail"))
    outer = Window.partitionBy(*keys).orderBy("_b")
    tails = tails.select(*keys, "_b", F.lag("_tail").over(outer).alias("_prev_tail"))
    joined = staged.join(tails, keys + ["_b"], "left")
    joined = joined.withColumn("_first", F.col(prefix + order_col).isNull())
    joined = joined.withColumns({
        prefix + c: F.when(F.col("_first"), F.col(f"_prev_tail.{c}")).otherwise(F.col(prefix + c)) for c in carried})
    return joined.drop("_b", "_prev_tail", "_first")


def running_count(df: DataFrame, keys: list[str], order_col: str, flag_col: str, out: str,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Running sum of a 0/1 column along ``order_col`` per key (inclusive)."""
    staged = df.withColumn("_b", _bucket(order_col, bucket_seconds))
    inner = Window.partitionBy(*keys, "_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_local", F.sum(flag_col).over(inner))
    totals = staged.groupBy(*keys, "_b").agg(F.sum(flag_col).alias("_bucket_total"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_b", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    joined = staged.join(offsets, keys + ["_b"], "left")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop("_b", "_local", "_offset")


def earlier_max(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                bucket_seconds: int = 86400) -> DataFrame:
    """Add the largest ``value`` among the rows before each row of the same key; the first row gets NULL.

    Rows are ordered by the time ``order[0]``, then by the other columns. Rows with NULL
    keys belong together, and NULL times come first. Pass a stored table: it is read twice.
    """
    staged = df.withColumn("_b", _bucket(order[0], bucket_seconds))
    inner = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_local", F.max(value).over(inner))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    group = [*keys, "_b"]
    tops = df.withColumn("_b", _bucket(order[0], bucket_seconds)).groupBy(*group).agg(F.max(value).alias("_top"))
    tops = tops.withColumn("_before", F.max("_top").over(before)).select(
        *[F.col(c).alias(f"_of_{c}") for c in group], "_before")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group])
    return (staged.join(tops, same).withColumn(out, F.greatest("_local", "_before"))
            .drop("_b", "_local", "_before", *[f"_of_{c}" for c in group]))
