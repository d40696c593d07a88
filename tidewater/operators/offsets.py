"""Constant offsets of observers that measured the same things, by least squares.

Every value is modelled as the observer's offset plus the level of what it
measured. The levels drop out: only how far a value lies from the mean of its cell
counts. What is left is a linear system over the observers, solved by conjugate
gradients. Each step is one pass over the shared values, and its state is written to
the shared scratch folder, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components, if_small
from tidewater.session import stored

PRECISION = 1e-10  # length of the residual, each observer weighed by its shared cells


def common_offsets(values: DataFrame, observer: str, cell: list[str], value: str) -> DataFrame:
    """``observer, group_id, shared, offset`` for every observer of ``values`` (one row per observer and cell).

    Observers that share a cell are linked; a group is all that are linked directly or through
    a chain, named by its smallest observer. A group's offsets sum to 0. ``shared`` counts an
    observer's cells that another one also has; without any the offset is 0.
    """
    in_cell = Window.partitionBy(*cell)
    every = stored(values.select(F.col(observer).alias("observer"), *cell, F.col(value).alias("value"))
                   .withColumn("n", F.count(F.lit(1)).over(in_cell)).withColumn("first", F.min("observer").over(in_cell)), "cells")
    shared = every.where("n > 1")
    groups = connected_components(every.select(F.col("observer").alias("v")), shared.select(
        F.col("observer").alias("src"), F.col("first").alias("dst")))

    def from_mean(column: str) -> Column:
        return F.sum(F.col(column) - F.col("mean"))

    start = (shared.withColumn("mean", F.avg("value").over(in_cell)).groupBy("observer")
             .agg(from_mean("value").alias("left"), F.sum(1 - 1 / F.col("n")).alias("weight"), F.count(F.lit(1)).alias("shared"))
             .withColumn("offset", F.lit(0.0)).withColumn("step", F.col("left") / F.col("weight")))
    state = stored(start, "offsets")
    length = F.coalesce(F.sum(F.col("left") ** 2 / F.col("weight")), F.lit(0.0))
    first = now = state.agg(length).first()[0]
    while now > max(PRECISION ** 2, 1e-24 * first):
        moved = (shared.select("observer", *cell).join(if_small(state.select("observer", "step")), "observer")
                 .withColumn("mean", F.avg("step").over(in_cell)).groupBy("observer").agg(from_mean("step").alias("change")))
        state = stored(state.join(if_small(moved), "observer"), "offsets")
        far = now / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = (state.withColumn("offset", F.col("offset") + far * F.col("step"))
                 .withColumn("left", F.col("left") - far * F.col("change")).drop("change"))
        before, now = now, state.agg(length).first()[0]
        state = state.withColumn("step", F.col("left") / F.col("weight") + now / before * F.col("step"))

    known = groups.select(F.col("v").alias("observer"), F.col("component").alias("group_id")).join(
        state.select("observer", "shared", "offset"), "observer", "left").fillna(0, ["shared", "offset"])
    centres = known.groupBy("group_id").agg(F.avg("offset").alias("centre"))
    return known.join(centres, "group_id").select(
        F.col("observer").alias(observer), "group_id", "shared", (F.col("offset") - F.col("centre")).alias("offset"))
