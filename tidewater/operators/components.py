"""Connected components of an edge list by minimum labels with shortcuts.

Each round every vertex takes the smallest label among itself and its
neighbours, then the label that its new label's vertex has. The second step
halves the way to the smallest vertex, so long chains take few rounds. Every
round's labels are written to the shared scratch folder, so a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored


BROADCAST_ROWS = 500_000  # of two or three 8-byte columns
LEAST_FILES = 8
ROWS_PER_FILE = 200_000


def if_small(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast if there are at most ``BROADCAST_ROWS``."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def connected_components(vertices: DataFrame | None, edges: DataFrame, vertex: str = "v",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component``: component is the smallest vertex value of its component.

    Without ``vertices`` they are the ends of ``edges``.
    """
    both = stored(edges.select(F.explode(F.array(F.struct(F.col(src).alias("a"), F.col(dst).alias("b")),
                                                 F.struct(F.col(dst).alias("a"), F.col(src).alias("b")))).alias("edge"))
                  .select("edge.*").where(F.col("a") != F.col("b")).distinct(), "edges")
    vertices = both.select(F.col("a").alias("v")) if vertices is None else vertices.select(F.col(vertex).alias("v"))
    # A table of few rows in many files would cost more to write than to compute.
    files = max(LEAST_FILES, both.count() // ROWS_PER_FILE)
    labels = stored(vertices.distinct().select("v", F.col("v").alias("label"), F.lit(True).alias("changed")), "labels")
    while not labels.where("changed").isEmpty():
        offered = both.join(if_small(labels), both["a"] == labels["v"]).select(F.col("b").alias("v"), "label")
        lowest = stored(labels.select("v", "label", F.col("label").alias("old")).unionByName(
            offered, allowMissingColumns=True).groupBy("v").agg(F.min("label").alias("label"), F.max("old").alias("old"))
            .coalesce(files), "labels")
        onward = lowest.select(F.col("v").alias("label"), F.col("label").alias("next"))
        labels = stored(lowest.join(if_small(onward), "label").select(
            "v", F.col("next").alias("label"), (F.col("next") < F.col("old")).alias("changed")), "labels")
    return labels.select(F.col("v").alias(vertex), F.col("label").alias("component"))
