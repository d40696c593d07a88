"""64-bit hashes of all words of many texts at once, alike on every machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_TEXT_BYTES = 1 << 21
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_powers: dict[int, np.ndarray] = {}


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """Fixed random odd multipliers."""
    return np.random.default_rng(seed).integers(1 << 62, size=count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BASE = int(odd_numbers(1, seed=1)[0])
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, length: int) -> np.ndarray:
    if len(_powers.get(base, ())) < length:
        row = np.full(max(length, 2 * _TEXT_BYTES), base, np.uint64)
        row[0] = 1
        _powers[base] = np.cumprod(row)
    return _powers[base][:length]


def hashed_words(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words (A-Z lower-cased) of neighbouring texts, with each text's bounds in them.

    Null and blank texts have no words. A word's hash is a polynomial of its
    bytes, taken from running sums over the whole stretch of texts.
    """
    start = 0
    while start < len(texts):
        rows, size = [], 0
        while start < len(texts) and (not rows or size < _TEXT_BYTES):
            rows.append((texts[start] or "").encode().lower() + b" ")
            size += len(rows[-1])
            start += 1
        data = np.frombuffer(b" " + b"".join(rows), np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[data].view(np.int8))) + 1
        first, end = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _power(_BASE, len(data)))])
        length = (end - first).astype(np.uint64)
        words = mixed((sums[end] - sums[first]) * _power(_INVERSE, len(data))[first] + length)
        yield words, np.searchsorted(first, np.cumsum([1] + [len(x) for x in rows]))


def piece_hasher(data: np.ndarray, seed: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that hashes as many pieces of ``data`` (bytes) at once.

    Equal pieces have equal hashes wherever they are; the length is not part of them.
    """
    base = int(odd_numbers(1, seed)[0])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _power(base, len(data)))])
    back = _power(pow(base, -1, 1 << 64), len(data) + 1)
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * back[starts])
