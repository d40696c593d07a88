"""Finding passages of a benchmark in documents, small edits included.

Benchmark items are cut into overlapping windows. If a text holds a window of m
bytes with at most k edits, the two share at least m - q + 1 - kq q-grams, on
diagonals no more than k apart (the q-gram lemma). So shared q-grams are counted
in overlapping bands of diagonals, and only regions that reach the bound are
aligned, inside their band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored

WINDOW = 64
STEP = 8
EDIT_SHARE = 0.1
GRAM = 8  # bytes, so that a q-gram is one 64-bit number
BLOCK_BYTES = 1 << 19  # of benchmark text that the driver and tasks hold at once, about
_GAP = 2 * GRAM  # bytes between neighbouring texts, more than any window may have edits
_TEXT_BYTES = 4 << 20  # of documents that a task looks at together
_FILTER_BITS = 22


def _plain(text: str | None) -> bytes:
    """Lower case (A-Z) with single spaces between words."""
    return b" ".join((text or "").encode().lower().split())


def _grams(text: bytes) -> np.ndarray:
    """The ``GRAM`` bytes from each place of ``text`` as one number."""
    grams = np.empty(max(len(text) - GRAM + 1, 0), np.uint64)
    for i in range(min(GRAM, len(grams))):
        grams[i::GRAM] = np.frombuffer(text, "<u8", len(grams[i::GRAM]), i)
    return grams


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


class PassageIndex:
    """The windows of some benchmark items and where their q-grams are."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.owner, windows, self.short = [], [], {}
        for item, text in items:
            plain = _plain(text)
            if len(plain) < 2 * GRAM:
                if plain:  # too short to tell a copy from chance inside a text
                    self.short.setdefault(plain, []).append(item)
                continue
            last = max(len(plain) - WINDOW, 0)
            for start in sorted({*range(0, last, STEP), last}):
                self.owner.append(item)
                windows.append(plain[start:start + WINDOW])
        self.lengths = np.array([len(w) for w in windows], dtype=np.int64)
        self.edits = (self.lengths * EDIT_SHARE).astype(np.int64)
        self.needed = np.maximum(self.lengths - GRAM + 1 - GRAM * self.edits, 1)
        self.band = int(self.edits.max(initial=0)) + 1
        self.windows = np.zeros((len(windows), WINDOW), np.uint8)
        for row, window in zip(self.windows, windows):
            row[:len(window)] = np.frombuffer(window, np.uint8)
        grams = [_grams(w) for w in windows]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.values, self.first, self.uses = np.unique(every[order], return_index=True, return_counts=True)
        self.window = np.repeat(np.arange(len(windows)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, np.int64)])[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[_slots(self.values)] = True

    def search(self, text: bytes) -> pd.DataFrame:
        """``window, start, end, edits`` of the places in ``text`` that hold a window."""
        grams = _grams(text)
        at = np.flatnonzero(self.maybe[_slots(grams)])
        found = np.searchsorted(self.values, grams[at])
        found[found == len(self.values)] = 0
        real = self.values[found] == grams[at]
        at, found = at[real], found[real]
        uses = self.uses[found]
        entry = np.repeat(self.first[found] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        window = self.window[entry]
        # A diagonal lies in two bands: the one that starts at or before it, and the one before that.
        band = (np.repeat(at, uses) - self.place[entry] + WINDOW) // self.band
        bands = len(text) // self.band + WINDOW
        keys, counts = np.unique(window * bands + band, return_counts=True)
        following = np.searchsorted(keys, keys + 1) % max(len(keys), 1)
        both = counts + np.where(keys[following] == keys + 1, counts[following], 0)
        lone = np.searchsorted(keys, keys - 1) % max(len(keys), 1)
        starts = np.concatenate([keys, keys[keys[lone] != keys - 1] - 1])
        totals = np.concatenate([both, counts[keys[lone] != keys - 1]])
        window, band = starts // bands, starts % bands
        enough = totals >= self.needed[window]
        return self._align(text, window[enough], band[enough] * self.band - WINDOW)

    def _align(self, text: bytes, window: np.ndarray, diagonal: np.ndarray) -> pd.DataFrame:
        """Align windows with the text on the diagonals of two bands, all at once."""
        width = 2 * self.band
        padded = np.zeros(len(text) + 4 * WINDOW + 2 * width, np.uint8)
        padded[2 * WINDOW:2 * WINDOW + len(text)] = np.frombuffer(text, np.uint8)
        across = np.arange(width)
        places = diagonal[:, None] + across + 2 * WINDOW
        costs = np.zeros((len(window), width), np.int64)
        for i in range(WINDOW):
            here = i < self.lengths[window]
            step = costs + (padded[places + i] != self.windows[window, i][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], costs[:, 1:] + 1)
            step = np.minimum.accumulate(step - across, axis=1) + across
            costs = np.where(here[:, None], step, costs)
        ends = costs.argmin(axis=1)
        edits = costs[np.arange(len(window)), ends]
        end = diagonal + ends + self.lengths[window]
        rows = pd.DataFrame({"window": window, "start": end - self.lengths[window], "end": end, "edits": edits})
        return rows[edits <= self.edits[window]]


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key, item, first_word, last_word, edits``: each document that holds a passage of each item.

    A passage is a window of ``WINDOW`` bytes, or the whole item if shorter, with
    at most ``EDIT_SHARE`` of it edited; case and white space do not count. So any
    fragment of ``WINDOW + STEP - 1`` bytes is found. Items under ``2 * GRAM`` bytes
    are found only where they are a document's whole text. The word numbers (from 0)
    span all passages of the item in the document; ``edits`` is that of the best window.

    Null and empty documents and items give no rows. Documents are searched whole,
    however long. Repeated documents give repeated rows, as do repeated items with
    different ids. Other columns are ignored. The benchmark is dealt into blocks of
    about ``BLOCK_BYTES``, and all documents are searched for one block at a time.
    """
    kinds = f"`{key}` {docs.schema[key].dataType.simpleString()}, `{item}` {benchmark.schema[item].dataType.simpleString()}"
    schema = f"{kinds}, first_word long, last_word long, edits long"

    def with_block(items: list[tuple[object, str | None]]) -> DataFrame:
        index = PassageIndex(items)

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [_plain(x) for x in batch.column(1).to_pylist()]
                whole = [(d, i, 0, text.count(b" "), 0) for d, text in enumerate(texts) for i in index.short.get(text, ())]
                if whole:
                    yield rows(batch, whole)
                upto = np.cumsum([0] + [len(x) + _GAP for x in texts])
                first = 0
                while first < len(texts):
                    last = max(first + 1, int(np.searchsorted(upto, upto[first] + _TEXT_BYTES)))
                    found = index.search(bytes(_GAP).join(texts[first:last]))
                    if len(found):
                        yield rows(batch, passages(texts, upto, first, found))
                    first = last

        def passages(texts, upto, first, found) -> list[tuple]:
            found["doc"] = np.searchsorted(upto, found["end"] + upto[first] - 1, side="right") - 1
            found["item"] = found["window"].map(dict(enumerate(index.owner)))
            best = found.groupby(["doc", "item"], as_index=False).agg({"start": "min", "end": "max", "edits": "min"})
            word = lambda d, at: texts[d][:max(at - int(upto[d] - upto[first]), 0)].count(b" ")
            return [(d, i, word(d, start), word(d, end - 1), edits) for d, i, start, end, edits in zip(
                *(best[c].tolist() for c in ("doc", "item", "start", "end", "edits")))]

        def rows(batch, found) -> pa.RecordBatch:
            doc, items, *numbers = zip(*found)
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(items), *[pa.array(x, pa.int64()) for x in numbers]],
                [key, item, "first_word", "last_word", "edits"])

        return docs.select(key, text).mapInArrow(look, schema)

    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    dealt = benchmark.select(item, item_text, F.pmod(F.xxhash64(item_text), F.lit(max(blocks, 1))).alias("_block"))
    in_block = lambda n: with_block([(row[0], row[1]) for row in dealt.where(F.col("_block") == n).collect()])
    if blocks <= 1:
        return in_block(0)
    return reduce(DataFrame.unionByName, [stored(in_block(n), "passages") for n in range(blocks)])
