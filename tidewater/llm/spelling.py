"""Spelling variants: words one inserted, deleted or replaced letter apart, grouped under the commonest.

Two words that are one edit apart agree in everything outside some short gap. So
every word goes to a tile for each gap, named by the text around it. In a tile the
gaps form a padded matrix of code points. Blocks of its rows are compared at once:
two words are one edit apart if their common prefix and suffix together are as long
as the longer word less one. A gap is ``GAP`` letters wide, so a tile has at most as many
words as there are ways to fill it (8,190), however large the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import mixed, odd_numbers, piece_hasher
from tidewater.session import stored

GAP = 2
_HELD_WORDS = 100_000  # distinct words that a task holds before it passes their counts on
_TEXTS = 500  # taken out of a batch at once
_PAIRS = 1 << 16  # compared at once
_AROUND = odd_numbers(4, seed=11)
# Letters are A-Z and U+00C0 to U+00FF. In Latin-1 each is one byte, and everything else becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of letters of ``text``, A-Z lower-cased, in Latin-1; none for null."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split(b" ")


def _counted(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses: Counter = Counter()

    def told() -> pa.RecordBatch:
        rows = [(word, n) for word, n in uses.items() if len(word) >= least]
        uses.clear()
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.binary()),
                                           pa.array([n for _, n in rows], pa.int64())], ["letters", "n"])

    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS):
            for text in batch.column(0).slice(start, _TEXTS).to_pylist():
                uses.update(letter_runs(text))
                if len(uses) > _HELD_WORDS:
                    yield told()
    yield told()


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word once for each gap, as the longer and as the shorter word of a pair."""
    for batch in batches:
        words = batch.column(1).to_pylist()
        data = np.frombuffer(b"".join(words), np.uint8)
        length = np.array([len(w) for w in words], np.int64)
        first = np.cumsum(length) - length
        hashers = [piece_hasher(data, seed) for seed in (12, 13)]
        padded = np.concatenate([data, np.zeros(GAP, np.uint8)])
        for missing in (0, 1):  # letters that the word has fewer than the longer word of the pair
            longer = length + missing
            gaps = -(-longer // GAP)
            word = np.repeat(np.arange(len(words)), gaps)
            start = GAP * (np.arange(len(word)) - np.repeat(np.cumsum(gaps) - gaps, gaps))
            filled = np.minimum(GAP, longer[word] - start) - missing
            begin, end = first[word] + start, first[word] + start + filled
            frames = [mixed(h(first[word], begin) * _AROUND[0] + h(end, first[word] + length[word]) * _AROUND[1]
                            + longer[word].astype(np.uint64) * _AROUND[2] + start.astype(np.uint64) * _AROUND[3])
                      for h in hashers]
            letters = np.where(np.arange(GAP) < filled[:, None], padded[begin[:, None] + np.arange(GAP)], 0)
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(f.view(np.int64)) for f in frames], pa.array(letters @ (256 ** np.arange(GAP)), pa.int32()),
                 pa.array(filled, pa.int32()), batch.column(0).take(pa.array(word)), batch.column(2).take(pa.array(word))],
                ["tile", "frame", "letters", "filled", "id", "n"])


def one_edit_apart(one: np.ndarray, other: np.ndarray, lengths: np.ndarray, other_lengths: np.ndarray) -> np.ndarray:
    """Whether the rows of two padded code-point matrices, which differ, are one edit apart."""
    width = one.shape[1]
    places = np.arange(width)
    prefix = np.logical_and.accumulate((one == other) & (places < np.minimum(lengths, other_lengths)[:, None]), axis=1).sum(axis=1)
    at, other_at = lengths[:, None] - 1 - places, other_lengths[:, None] - 1 - places
    same = np.take_along_axis(one, np.maximum(at, 0), 1) == np.take_along_axis(other, np.maximum(other_at, 0), 1)
    suffix = np.logical_and.accumulate(same & (at >= 0) & (other_at >= 0), axis=1).sum(axis=1)
    return (prefix + suffix >= np.maximum(lengths, other_lengths) - 1) & (abs(lengths - other_lengths) <= 1)


def _near(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair in whole tiles that is one edit apart."""
    tile, frame, letters, filled, ids, n = (column.to_numpy() for column in tiles.columns)
    same = (tile[1:] == tile[:-1]) & (frame[1:] == frame[:-1])
    number = np.concatenate([[0], np.cumsum(~same)])
    left = np.bincount(number)[number] - 1  # rows of the tile after this one
    left -= np.arange(len(number)) - np.flatnonzero(np.concatenate([[True], ~same]))[number]
    matrix = (letters[:, None] >> (8 * np.arange(GAP))) & 255
    rows = np.flatnonzero(left)
    step = 1
    while len(rows):  # every row against the one ``step`` further on, a block at a time
        for at in range(0, len(rows), _PAIRS):
            a = rows[at:at + _PAIRS]
            b = a + step
            near = one_edit_apart(matrix[a], matrix[b], filled[a], filled[b])
            a, b = a[near], b[near]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
                    (ids[a], ids[b]), (ids[b], ids[a]), (n[b], n[a]))], ["id", "near", "near_n"])
        step += 1
        rows = rows[left[rows] >= step]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch.column(0).to_numpy()
        cut = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0  # the last tile may go on in the next batch
        if cut:
            yield from _near(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if sum(len(x) for x in held):
        yield from _near(pa.Table.from_batches(held))


def _roots(forms: DataFrame) -> DataFrame:
    """``id, root``: where the forms of ``id, form_id`` lead in the end. Every round doubles the steps taken."""
    roots = stored(forms.select("id", F.col("form_id").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3,
                      least_ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of the texts.

    Words are runs of the letters A-Z (lower-cased) and U+00C0 to U+00FF with at least
    ``least_length`` letters and ``least_count`` occurrences, ``n``. ``n_near`` counts the
    words one edit apart. The commonest of them (ties: the first in code-point order) is
    the word's ``form`` if it is at least ``least_ratio`` times as common (2 or more), else
    null. ``root`` is where following forms ends, the word itself without one.

    Null and empty texts have no words. Texts are read whole, and words may have any
    length. Repeated documents count each time; other columns are ignored.
    """
    counts = docs.select(text).mapInArrow(lambda batches: _counted(least_length, batches), "letters binary, n long")
    frequent = counts.groupBy("letters").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    # Stored in code-point order, so that numbers compare like words.
    words = stored(stored(frequent, "frequent-words").orderBy("letters").select(
        F.monotonically_increasing_id().alias("id"), "letters", "n"), "words")
    tiles = words.mapInArrow(_tiled, "tile long, frame long, letters int, filled int, id long, n long")
    near = tiles.repartition("tile").sortWithinPartitions("tile", "frame").mapInArrow(_compared, "id long, near long, near_n long")
    best = F.max(F.struct("near_n", (-F.col("near")).alias("place")))
    nearest = stored(near.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
                     .select("id", "n_near", (-F.col("best.place")).alias("form_id"), F.col("best.near_n").alias("form_n")),
                     "nearest-words")
    forms = nearest.join(words.select("id", "n"), "id").where(F.col("form_n") >= least_ratio * F.col("n"))
    forms = stored(forms.select("id", "form_id", "form_n"), "forms")
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.decode("letters", "ISO-8859-1").alias(name))
    led = (forms.join(_roots(forms).withColumnRenamed("root", "root_id"), "id")
           .join(named("form"), "form_id").join(named("root"), "root_id").select("id", "form", "root", "form_n"))
    word = F.decode("letters", "ISO-8859-1")
    return (words.join(nearest.select("id", "n_near"), "id", "left").join(led, "id", "left")
            .select(word.alias("word"), "form", F.coalesce("root", word).alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
