"""Placing documents in shards by a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of fixed points. A document
hashes to a point and belongs to the next node clockwise. Each shard has a
capacity; documents beyond it continue clockwise to the next shard with room.
With no slack the shards' row counts differ by at most one; with slack fewer
documents overflow and fewer move when a shard is added.

Where the overflow goes depends on the number of documents at each point
only. That histogram has at most ``RING_POINTS`` rows whatever the size of the
corpus, so it is summed by Spark and solved on the driver; documents are then
placed by their rank at their point, in parallel.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_POINTS = 1 << 14


def clockwise_shards(shards: int, nodes: int, points: int = RING_POINTS) -> np.ndarray:
    """For each ring point, all shards in the order in which they follow clockwise."""
    owners: dict[int, list[int]] = {}
    for shard in range(shards):
        for node in range(nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            owners.setdefault(int.from_bytes(digest, "little") % points, []).append(shard)
    order = list(range(shards))
    table = np.empty((points, shards), dtype=np.int32)
    for lap in range(2):  # the first lap fills in what lies beyond the ring's end
        for point in range(points - 1, -1, -1):
            for shard in reversed(owners.get(point, [])):
                order.remove(shard)
                order.insert(0, shard)
            table[point] = order
    return table


def place_counts(counts: np.ndarray, shards: int, nodes: int, slack: float) -> pd.DataFrame:
    """Segments ``point, first, last, shard, base``: ranks first..last-1 at a point go to
    ``shard`` and take its slots from ``base`` on."""
    total = int(counts.sum())
    if slack:
        room = np.full(shards, math.ceil((1 + slack) * total / shards), dtype=np.int64)
    else:
        room = total // shards + (np.arange(shards) < total % shards).astype(np.int64)
    order = clockwise_shards(shards, nodes, len(counts))
    placed, filled = np.zeros_like(counts), np.zeros(shards, dtype=np.int64)
    segments = []
    for turn in range(shards):
        asked = order[:, turn]
        for shard in range(shards):
            at = np.flatnonzero((asked == shard) & (counts > placed))
            before = np.concatenate([[0], np.cumsum((counts - placed)[at])])
            upto = np.minimum(before, room[shard] - filled[shard])
            take = np.diff(upto)
            segments.append(pd.DataFrame({"point": at, "first": placed[at], "last": placed[at] + take,
                                          "shard": shard, "base": filled[shard] + upto[:-1]})[take > 0])
            placed[at] += take
            filled[shard] += take.sum()
    return pd.concat(segments, ignore_index=True).astype("int64")


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", nodes: int = 64,
                  slack: float = 0.0) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the place inside the shard, gapless from 0.

    Null keys hash to one point like any other value. Rows that share a key are
    placed one by one, so copies may lie in different shards. An empty table
    gives an empty table.
    """
    at_point = docs.withColumn("_point", F.pmod(F.xxhash64(F.col(key)), F.lit(RING_POINTS)))
    counts = np.zeros(RING_POINTS, dtype=np.int64)
    for point, n in at_point.groupBy("_point").count().collect():
        counts[point] = n
    spark = docs.sparkSession
    segments = spark.createDataFrame(place_counts(counts, shards, nodes, slack),
                                     "_point long, _first long, _last long, shard long, _base long")
    rank = F.row_number().over(Window.partitionBy("_point").orderBy(key)) - 1
    ranked = at_point.drop("shard", "slot").withColumn("_rank", rank)
    inside = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last"))
    return (ranked.join(segments, "_point").where(inside)
            .withColumn("slot", F.col("_base") + F.col("_rank") - F.col("_first"))
            .withColumn("shard", F.col("shard").cast("int"))
            .drop("_point", "_first", "_last", "_base", "_rank"))
