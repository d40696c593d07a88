"""Groups of near-duplicate documents by their sets of five-word shingles.

Documents with equal sets form a class at once. Each class has a signature of
``VALUES`` b-bit minimum hashes, cut into ``CHUNKS`` chunks. If two signatures
differ in at most ``2 * CHUNKS - 1`` values, some chunk has at most one of them
(pigeonhole). So a class is put in a bucket for every chunk with every one of
its values left out, and such a pair always meets. Buckets yield links between
close signatures, connected classes form families, and within a family full
shingle sets decide.

With a similarity of 0.80 two signatures differ in 6.4 of 32 values on average
and in more than 15 once in about 7,000 pairs; with 0.85, once in 290,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import hashed_words, mixed, odd_numbers
from tidewater.llm.linking import components_of, joined, linked_roots
from tidewater.operators.components import if_small
from tidewater.session import stored

SHINGLE = 5
VALUES = 32
CHUNKS = 8
MOST_DIFFERENT = 2 * CHUNKS - 1
BUCKET_ROWS = 20_000  # rows of a bucket, and documents of a family, that are compared at once
FAMILY_ROWS = 4_000
_odd = odd_numbers(VALUES + SHINGLE + 1, seed=2)
_HASHES, _PLACES, _STEP = _odd[:VALUES], _odd[VALUES:-1], _odd[-1]


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Each text's set as sorted 64-bit hashes of its runs of five words, A-Z lower-cased.

    A text of one to four words has one shingle, all of it; null and blank texts have none.
    """
    for words, bounds in hashed_words(texts):
        runs = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
        for i in range(SHINGLE):
            runs = runs * _STEP + words[i:i + len(runs)]
        runs = mixed(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= SHINGLE:
                yield np.unique(runs[a:b - SHINGLE + 1])
            else:
                yield mixed((words[a:b] * _PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else runs[:0]


def signature(shingles: np.ndarray) -> bytes:
    """``VALUES`` 16-bit numbers: for each of as many hashes, part of the least hash in the set."""
    least = [(shingles * h).min() for h in _HASHES]
    return (mixed(np.array(least)) >> np.uint64(48)).astype("<u2").tobytes()


def _sketched(key: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(1).to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
             pa.array([signature(s) if len(s) else None for s in sets], pa.binary())],
            [key, "n_shingles", "digest", "signature"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=f"S{2 * VALUES}").view("<u2").reshape(-1, VALUES)


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``group, member, root, value``: every class once for each chunk and value left out of it."""
    for batch in batches:
        values = mixed(_matrix(batch.column(2)).astype(np.uint64) + np.arange(VALUES, dtype=np.uint64) * _STEP)
        for chunk in np.array_split(np.arange(VALUES), CHUNKS):
            whole = values[:, chunk].sum(axis=1)
            for out in chunk:
                bucket = mixed(whole - values[:, out] + np.uint64(out))
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), *batch.columns],
                                                 ["group", "member", "root", "value"])


def _cells_apart(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the cells whose rows have different roots."""
    cells, roots = table.column(0).to_numpy(), table.column(1).to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    apart = np.minimum.reduceat(roots, starts) != np.maximum.reduceat(roots, starts)
    return starts[apart], np.diff(np.append(starts, len(cells)))[apart]


def _close_signatures(table: pa.Table) -> list[tuple]:
    starts, sizes = _cells_apart(table)
    if not len(starts):
        return []
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.arange(len(first)) - first + np.repeat(starts, sizes)
    values, roots = _matrix(table.column(2).take(pa.array(rows))), table.column(1).to_numpy()[rows]
    # Most cells hold texts that are all close to the first one.
    close = (values != values[first]).sum(axis=1) <= MOST_DIFFERENT
    alike = np.logical_and.reduceat(close, np.cumsum(sizes) - sizes)
    some = np.repeat(alike, sizes) & (roots != roots[first])
    pairs = list(zip(roots[first[some]].tolist(), roots[some].tolist()))
    for at, size in zip((np.cumsum(sizes) - sizes)[~alike].tolist(), sizes[~alike].tolist()):
        here = values[at:at + size]
        pairs += joined(lambda row, others: (here[others] != here[row]).sum(axis=1) <= MOST_DIFFERENT, roots[at:at + size])
    return pairs


def _similar_sets(percent: int, table: pa.Table) -> list[tuple]:
    pairs, roots = [], table.column(1).to_numpy()
    for start, size in zip(*(x.tolist() for x in _cells_apart(table))):
        sets = list(shingle_sets(table.column(2).slice(start, size).to_pylist()))
        sizes = np.array([len(s) for s in sets])
        known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        here = np.zeros(len(known), np.int32)

        def near(row: int, others: np.ndarray) -> np.ndarray:
            fits = (100 * sizes[others] >= percent * sizes[row]) & (100 * sizes[row] >= percent * sizes[others])
            close = np.zeros(len(others), bool)
            some = others[fits]
            if len(some):
                here[numbers[bounds[row]:bounds[row + 1]]] = 1
                together = np.concatenate([numbers[bounds[x]:bounds[x + 1]] for x in some.tolist()])
                both = np.add.reduceat(here[together], np.concatenate([[0], np.cumsum(sizes[some])[:-1]]))
                here[numbers[bounds[row]:bounds[row + 1]]] = 0
                close[fits] = 100 * both >= percent * (sizes[some] + sizes[row] - both)
            return close

        pairs += joined(near, roots[start:start + size])
    return pairs


def near_duplicate_groups(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id, kept`` for each document.

    Documents are linked if 100 times the size of their sets' intersection is at
    least ``percent`` times that of the union. ``component_id`` is the smallest key
    reachable by links, and ``kept`` marks the document that has it. Null and
    blank documents have no shingles, link with nothing and are kept. Keys are
    integers; ``percent`` should be 80 or more, for which the signatures are made.
    """
    docs = docs.select(F.col(key).cast("long").alias(key), text)
    sketches = stored(docs.mapInArrow(
        partial(_sketched, key), f"`{key}` long, n_shingles long, digest binary, signature binary"), "sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min(key).alias("member"), F.first("signature").alias("signature")), "classes")
    buckets = classes.select("member", F.col("member").alias("root"), "signature").mapInArrow(
        _bucketed, "group long, member long, root long, value binary")
    families = components_of(linked_roots(buckets, _close_signatures, BUCKET_ROWS)).select(
        F.col("root").alias("member"), F.col("component").alias("group"))
    members = stored(docs.join(if_small(families), docs[key] == families["member"])
                     .select("group", "member", F.col("member").alias("root"), F.col(text).alias("value")), "members")
    similar = linked_roots(members, partial(_similar_sets, percent), FAMILY_ROWS)
    groups = components_of(similar).withColumnRenamed("root", "member")
    labelled = classes.select("digest", "member").join(groups, "member", "left").select(
        "digest", F.coalesce("component", "member").alias("_component"))
    return (sketches.join(labelled, "digest", "left").withColumn("component_id", F.coalesce("_component", key))
            .select(key, "n_shingles", "component_id", (F.col("component_id") == F.col(key)).alias("kept")))
