"""A compact trie of word pairs with quantised probabilities.

The first level numbers the contexts. Monotone pointers say where each
context's successors begin in the second level. There successors are stored
relative to their context: the last value of the context before is added, which
makes the whole level one monotone sequence. Both sequences are in Elias-Fano
form in a memory-mapped file that is gone when the trie is.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

import numpy as np

DISCOUNT = 0.75  # taken from every pair's count and given to unseen successors
_LOWEST = -9.0  # log10 of the least probability that a code can say


def quantised(probability: np.ndarray) -> np.ndarray:
    """One byte per probability: steps of equal ratio from 10 ** -9 to 1; 0 for none."""
    log = np.log10(np.maximum(probability, 1e-30))
    return np.where(probability > 0, np.clip(np.rint(254 * (1 - log / _LOWEST)) + 1, 1, 255), 0).astype(np.uint8)


PROBABILITY = np.concatenate([[0.0], 10 ** (_LOWEST * (1 - np.arange(255) / 254))])


class EliasFano:
    """A monotone sequence: low bits as they are, high parts as gaps in unary."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.int64)
        self.low_bits = max(int(values[-1] // len(values)).bit_length() - 1, 0) if len(values) else 0
        high = (values >> self.low_bits) + np.arange(len(values))
        bits = np.zeros((int(high[-1]) // 64 + 1) * 64 if len(high) else 64, np.uint8)
        bits[high] = 1
        low = (values[:, None] >> np.arange(self.low_bits)) & 1
        packed = [np.packbits(bits, bitorder="little"), np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                  np.zeros(8, np.uint8)]
        with tempfile.TemporaryFile() as file:
            file.write(b"".join(part.tobytes() for part in packed))
            file.flush()
            data = np.memmap(file, np.uint8, "r")
        self.high, self.low = data[:len(packed[0])].view("<u8"), data[len(packed[0]):]
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, index, side="right") - 1
        word, rank = self.high[block], (index - self.before[block]).astype(np.int64)
        place = np.zeros(len(index), np.int64)
        for half in (32, 16, 8, 4, 2, 1):  # find the bit with this rank by halves of the word
            ones = np.bitwise_count((word >> place.astype(np.uint64)) & np.uint64((1 << half) - 1)).astype(np.int64)
            place, rank = np.where(rank >= ones, place + half, place), np.where(rank >= ones, rank - ones, rank)
        high = 64 * block + place - index
        at, low = index * self.low_bits, np.zeros(len(index), np.int64)
        for byte in range(-(-(self.low_bits + 7) // 8) if self.low_bits else 0):
            low |= self.low[np.minimum(at // 8 + byte, len(self.low) - 1)].astype(np.int64) << (8 * byte)
        return (high << self.low_bits) | ((low >> (at % 8)) & ((1 << self.low_bits) - 1))


class PairTrie:
    """Probabilities of successors by context, from counted pairs of word numbers."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray,
                 totals_of: Callable[[np.ndarray], np.ndarray] | None = None):
        """Pairs must be distinct and sorted by context, then word.

        ``totals_of`` gives the full counts of contexts of which only some successors are here.
        """
        self.contexts, first, sizes = np.unique(contexts, return_index=True, return_counts=True)
        self.sizes = sizes
        if totals_of:
            totals = totals_of(self.contexts)
        else:
            totals = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
        self.pointers = EliasFano(np.append(first, len(contexts)))
        last = words[first + sizes - 1]
        base = np.concatenate([[0], np.cumsum(last + 1)])[:-1]
        self.successors = EliasFano(words + np.repeat(base, sizes))
        self.codes = quantised((counts - DISCOUNT) / np.repeat(totals, sizes))
        self.left_over = quantised(DISCOUNT * sizes / totals)

    def look_up(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair the code of its discounted probability (0: unseen) and the code of what
        its context leaves for unseen successors (0: the context is unseen)."""
        codes, left_over = np.zeros(len(words), np.uint8), np.zeros(len(words), np.uint8)
        if not len(self.contexts):
            return codes, left_over
        node = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        known = np.flatnonzero(self.contexts[node] == contexts)
        node, words = node[known], words[known]
        left_over[known] = self.left_over[node]
        low, high = self.pointers[node], self.pointers[node + 1]
        before = np.where(low > 0, self.successors[np.maximum(low - 1, 0)] + 1, 0)
        wanted, end = words + before, high
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.successors[np.minimum(middle, len(self.codes) - 1)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        place = np.minimum(low, len(self.codes) - 1)
        found = (low < end) & (self.successors[place] == wanted)
        codes[known[found]] = self.codes[place[found]]
        return codes, left_over
