"""Packing tokenized documents into as few fixed-length sequences as possible.

The plan depends on the histogram of piece lengths only, which has at most one
row per length up to the sequence length, however many documents there are.
Spark sums it, :func:`plan_sequences` solves it on the driver, and each piece
finds its place from its rank among the pieces of equal length.

The plan follows linear grouping: long pieces are dealt in order of length into
groups of equal size and rounded up to the longest of their group. With so few
sizes, good configurations of a sequence can be found by linear programming.
The actual pieces then take their group's places, and short ones go where they
fit best.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.ranks import gapless_ranks
from tidewater.llm.tokens import word_encoder

SIZE_GROUPS = 200  # at most
PIECES_PER_GROUP = 4  # at least, but for the only group of very few
SHORT_SHARE = 3  # pieces up to a third of a sequence are short


def token_pieces(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: ``key, piece, start, length, ids``.

    A document is its token ids and ``end_id``; null and blank texts are
    ``end_id`` alone. Only documents longer than ``capacity`` are cut. ``ids``
    holds little-endian unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = [(i, n, start // 4, min(len(ids) - start, 4 * capacity) // 4, ids[start:start + 4 * capacity])
                        for i, ids in enumerate(x + end for x in encoder.encode(part.column(1).to_pylist()))
                        for n, start in enumerate(range(0, len(ids), 4 * capacity))]
                index, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(index)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    [key, "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def _dearest(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size to put in one sequence for the highest total price.

    Row k of the table is the best worth of at most k pieces in every amount of room.
    """
    rooms = np.arange(capacity + 1)[:, None] - sizes
    best, choices = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        worth = np.where(rooms >= 0, best[rooms] + prices, 0)
        choices.append(np.where(worth.max(axis=1) > 0, worth.argmax(axis=1), -1))
        best = np.maximum(worth.max(axis=1), 0)
    column, room = np.zeros(len(sizes)), capacity
    for choice in reversed(choices):
        if choice[room] >= 0:
            column[choice[room]] += 1
            room -= sizes[choice[room]]
    return column


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations (how many pieces of each size) and how often to use each.

    Column generation: a knapsack finds the configuration worth most at the
    current prices, until none improves on the basis. Fractional uses are
    rounded down, so at most one sequence's worth of pieces per size is left over.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    uses = demand / np.diag(basis)
    for _ in range(50 * n):
        prices = np.linalg.solve(basis.T, np.ones(n))
        column = _dearest(sizes, prices, capacity)
        if column @ prices <= 1 + 1e-7:
            break
        step = np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratio.argmin())
        uses = np.maximum(uses - ratio[leaves] * step, 0)
        uses[leaves], basis[:, leaves] = ratio[leaves], column
    return [(basis[:, j].astype(int), int(uses[j] + 1e-6)) for j in range(n) if uses[j] + 1e-6 >= 1]


class _Spaces:
    """Runs of neighbouring sequences with equal free space, found by that space."""

    def __init__(self, capacity: int):
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.free: list[int] = []
        self.capacity = capacity

    def add(self, free: int, first: int, count: int) -> None:
        if free and count:
            if free not in self.runs:
                insort(self.free, free)
                self.runs[free] = []
            self.runs[free].append((first, count))

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        at = bisect_left(self.free, length)
        if at == len(self.free):
            return None
        free = self.free[at]
        first, count = self.runs[free].pop()
        if not self.runs[free]:
            del self.runs[free], self.free[at]
        return free, first, count


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, as rows
    ``length, rank, count, sequence, offset``.

    The piece of that length with rank ``rank + i`` goes to sequence
    ``sequence + i`` at ``offset``, for i below ``count``.
    """
    lengths = sorted((x for x in counts if counts[x]), reverse=True)
    used = dict.fromkeys(lengths, 0)
    spaces, places, opened = _Spaces(capacity), [], 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], count, sequence, offset))
        used[length] += count

    long = [x for x in lengths if x > capacity // SHORT_SHARE]
    upto = np.cumsum([counts[x] for x in long])
    if long:
        # Groups as runs [length, pieces left]; a length may be in two groups.
        bounds = np.linspace(0, upto[-1], min(SIZE_GROUPS, max(int(upto[-1]) // PIECES_PER_GROUP, 1)) + 1).astype(int)
        groups: dict[int, list[list[int]]] = {}
        for low, high in zip(bounds[:-1], bounds[1:]):
            inside = [[x, int(min(end, high) - max(end - counts[x], low))] for x, end in zip(long, upto)
                      if end > low and end - counts[x] < high]
            groups.setdefault(inside[0][0], []).extend(inside)
        sizes = np.array(list(groups))
        left = list(groups.values())
        demand = np.array([sum(n for _, n in runs) for runs in left], dtype=float)
        for pattern, times in best_configurations(sizes, demand, capacity):
            slots = [g for g, n in enumerate(pattern) for _ in range(n)]
            taken = []
            for g in slots:  # the next pieces of each slot's group, longest first
                need, runs = times, []
                while need and left[g]:
                    length, n = left[g][0]
                    step = min(n, need)
                    runs.append([length, step])
                    need -= step
                    left[g][0][1] -= step
                    if not left[g][0][1]:
                        left[g].pop(0)
                taken.append(runs + [[0, need]] * bool(need))
            while times:
                step, offset = min(runs[0][1] for runs in taken), 0
                for runs in taken:
                    if runs[0][0]:
                        place(runs[0][0], step, opened, offset)
                    offset += runs[0][0]
                    runs[0][1] -= step
                    if not runs[0][1]:
                        runs.pop(0)
                spaces.add(capacity - offset, opened, step)
                opened += step
                times -= step
    for length in lengths:
        while left_over := counts[length] - used[length]:
            found = spaces.tightest(length)
            if found is None:
                fit = capacity // length
                whole, rest = divmod(left_over, fit)
                for count, pieces in ((whole, fit), (1, rest)):
                    if count and pieces:
                        for i in range(pieces):
                            place(length, count, opened, i * length)
                        spaces.add(capacity - pieces * length, opened, count)
                        opened += count
                continue
            free, first, count = found
            step = min(count, left_over)
            place(length, step, first, capacity - free)
            spaces.add(free - length, first, step)
            spaces.add(free, first + step, count - step)
    return pd.DataFrame(places, columns=["length", "rank", "count", "sequence", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in it.

    ``length`` (1 to ``capacity``) says how long a piece is; ``order`` names
    columns that tell pieces apart. Pieces that tie in them are packed as
    separate pieces. Sequences have no gaps. An empty table gives an empty table.
    ``pieces`` is read three times, so pass a stored table.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity).sort_values(["length", "rank"])
    span = 1 << 48
    starts, first = (plan["length"] * span + plan["rank"]).to_numpy(), plan["rank"].to_numpy()
    sequence, offset = plan["sequence"].to_numpy(), plan["offset"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, length.to_numpy() * span + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - first[at], "offset": offset[at]})

    ranked = gapless_ranks(pieces.drop("rank", "sequence_id", "offset"), "length", order)
    return ranked.withColumn("_place", find("length", "rank")).select("*", "_place.*").drop("_place", "rank")
