"""Global positions without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each partition's
size is counted (one small row per partition), and a row's position is its
partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import stored

# monotonically_increasing_id() puts the partition id above the lower 33 bits.
_ROW_BITS = 33


def with_global_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` (ties broken by every column for a stable result)."""
    tie_break = [F.col(c) for c in df.columns]
    ordered = df.orderBy(*order, *tie_break).withColumn("_mid", F.monotonically_increasing_id())
    ordered = stored(ordered, "ordered")  # sizes and positions must come from one run of the sort
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    positioned = ordered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return positioned.withColumn(name, (F.col("_offset") + local + 1).cast("long")).drop("_mid", "_part", "_offset")
