"""Links between rows of the same group, however large one group is.

Only which rows hang together matters, so rows known to be connected share a root
and are not compared again. A group above a bound is dealt into blocks first. What
hangs together inside the blocks is then compared by one row each, and whole rows
meet only between parts that are still apart. So a large group of copies is read a
fixed number of times, while no link between different parts is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components, if_small
from tidewater.session import stored

LINKS = "src long, dst long"


def components_of(links: DataFrame) -> DataFrame:
    """``root, component`` of all ends of ``links``."""
    return connected_components(None, links, "root")


def with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with their ``root`` replaced by its component, if it has one."""
    return (rows.join(if_small(components), "root", "left")
            .withColumn("root", F.coalesce("component", "root")).drop("component"))


def joined(near: Callable[[int, np.ndarray], np.ndarray], roots: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of roots that connect what ``near`` connects: it says which of some rows are near a row.

    Every two rows are compared unless they already hang together, small parts first.
    """
    names, part = np.unique(roots, return_inverse=True)
    apart, left = len(names), np.argsort(np.bincount(part)[part], kind="stable")
    while apart > 1 and len(left):
        row, left = left[0], left[1:]
        others = left[part[left] != part[row]]
        if len(others):
            found = np.unique(part[others[near(row, others)]])
            yield from ((int(names[part[row]]), int(names[x])) for x in found)
            part[np.isin(part, found)] = part[row]
            apart -= len(found)


def whole_cells(links: Callable[[pa.Table], list[tuple]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``links`` in tables of whole cells; the rows are sorted by cell, the first column."""
    held: list[pa.RecordBatch] = []

    def found() -> Iterator[pa.RecordBatch]:
        pairs = links(pa.Table.from_batches(held)) if held else []
        held.clear()
        if len(pairs):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], ["src", "dst"])

    for batch in batches:
        cells = batch.column(0).to_numpy()
        if not len(cells):
            continue
        cut = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
        if cut:
            held.append(batch.slice(0, cut))
        if held and (cut or held[-1].column(0)[-1].as_py() != cells[0]):
            yield from found()
        held.append(batch.slice(cut))
    yield from found()


def _across(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` with ``cell`` such that rows of one group with different roots meet in some cell of about ``most`` rows.

    The largest part of a group never meets itself, so its rows are repeated only for every
    ``most / 2`` rows outside it.
    """
    parts = rows.groupBy("group", "root").agg(F.count(F.lit(1)).alias("n"))
    blocks = lambda n: F.ceil(n * 2 / most).cast("int")
    groups = stored(parts.groupBy("group").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("all"))
                    .select("group", F.col("main.root").alias("main"), blocks(F.col("main.n")).alias("main_blocks"),
                            blocks(F.col("all") - F.col("main.n")).alias("other_blocks")).where("other_blocks > 0"), "parts")
    is_main = F.col("root") == F.col("main")
    block = F.pmod(F.xxhash64("member"), F.when(is_main, F.col("main_blocks")).otherwise(F.col("other_blocks"))).cast("int")
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cell: Callable[..., Column] = lambda kind, a, b: F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"))
    with_main = F.when(is_main, F.transform(numbers("other_blocks"), lambda other: cell(0, F.col("block"), other))).otherwise(
        F.concat(F.transform(numbers("main_blocks"), lambda main: cell(0, main, F.col("block"))),
                 F.transform(numbers("other_blocks"), lambda other: cell(
                     1, F.least(other, F.col("block")), F.greatest(other, F.col("block"))))))
    return (rows.join(if_small(groups), "group").withColumn("block", block).withColumn("at", F.explode(with_main))
            .withColumn("cell", F.xxhash64("group", "at")))


def _fewer(links: DataFrame) -> DataFrame:
    """Links that connect the same. Copies meet in many cells, each with another first row.

    Every root is linked with the least of those below it that it has a link with, and so are these.
    """
    below = (links.select(F.greatest("src", "dst").alias("root"), F.least("src", "dst").alias("other"))
             .groupBy("root").agg(F.min("other").alias("src"), F.collect_set("other").alias("others")))
    ends = F.explode(F.array_append("others", F.col("root"))).alias("dst")
    return below.select("src", ends).where("src != dst")


def linked_roots(rows: DataFrame, links: Callable[[pa.Table], list[tuple]], most: int) -> DataFrame:
    """``src, dst``: links between the roots of ``rows`` (``group, member, root, value``) of the same group.

    ``links`` gets tables ``cell, root, value`` of whole cells, sorted by cell, and returns pairs of roots
    that connect all its rows which belong together. A cell has about ``most`` rows. Pass a stored table.
    """
    def look(cells: DataFrame) -> DataFrame:
        cells = cells.select("cell", "root", "value").repartition("cell").sortWithinPartitions("cell", "root")
        return _fewer(cells.mapInArrow(partial(whole_cells, links), LINKS))

    large = stored(rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
                   .select("group", F.ceil(F.col("n") / most).cast("int").alias("blocks")), "large-groups")
    if large.isEmpty():
        return look(rows.withColumn("cell", F.col("group")))
    block = F.pmod(F.xxhash64("member"), F.col("blocks"))
    found = [stored(look(rows.join(if_small(large), "group", "left").withColumn(
        "cell", F.when(F.col("blocks").isNull(), F.col("group")).otherwise(F.xxhash64("group", block)))), "links")]
    rows = stored(with_components(rows.join(if_small(large.select("group")), "group"), components_of(found[0])), "large-rows")
    first = rows.groupBy("group", "root").agg(F.min("member").alias("member"))
    found.append(stored(look(_across(rows.join(if_small(first), ["group", "root", "member"], "left_semi"), most)), "links"))
    if not found[1].isEmpty():
        rows = with_components(rows, components_of(found[1]))
    found.append(look(_across(rows, most)))
    return reduce(DataFrame.union, found)
