"""Gapless numbering of rows within groups, with no group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gapless_ranks(rows: DataFrame, group: str, order: list[str], rows_per_bin: int = 100_000) -> DataFrame:
    """``rows`` with ``rank``: 0, 1, 2, ... within each value of ``group``.

    A group is dealt into bins by a hash of ``order``. Rows are numbered inside
    their bin and shifted by the sizes of the group's earlier bins, so a group
    that holds most of the table is still numbered by many tasks. Rows that tie
    in ``order`` get different ranks in no particular order.
    """
    bins = max(1, -(-rows.count() // rows_per_bin))
    dealt = rows.withColumn("_bin", F.pmod(F.xxhash64(*order), F.lit(bins)))
    earlier = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_shift", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    inside = Window.partitionBy(group, "_bin").orderBy(*order)
    numbered = dealt.withColumn("_place", F.row_number().over(inside) - 1)
    return (numbered.join(shifts, [group, "_bin"])
            .withColumn("rank", F.col("_shift") + F.col("_place")).drop("_bin", "_shift", "_place"))
