"""Token ids of whole texts inside Spark tasks.

The tokenizer drops white space, so a text's ids are those of its words one
after another. Each task keeps the ids of the words it has met: a word is
encoded once, however often it occurs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np

CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 500
# Marks that form a token sequence of their own when they end a word of letters.
END_MARKS = "!#$%&*+,./:;=?-"
_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer for which white space only parts words
    and whose tokens at the end of a run of letters carry ``</w>``."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; null gives none."""
        split = [(text or "").encode().lower().split() for text in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = set().union(*split)
        self._learn(new)
        for row in split:
            yield b"".join(map(self.known.__getitem__, row))

    def _learn(self, new: set[bytes]) -> None:
        letters, parts, other = set(), [], set()
        for word in new:
            text = word.decode()
            stem = text.rstrip(END_MARKS)
            if stem.isalpha():
                letters.add(stem)
                parts.append((word, stem, text[len(stem):]))
            else:
                other.add(text)
        ids = self._encode_letters(list(letters))
        other.update(tail for _, _, tail in parts if tail)
        ids |= self._encode_each(list(other))
        for text in other:
            self.known[text.encode()] = ids[text]
        for word, stem, tail in parts:
            self.known[word] = ids[stem] + ids[tail] if tail else ids[stem]

    def _encode_each(self, texts: list[str]) -> dict[str, bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return {text: np.array(e.ids, dtype="<u4").tobytes() for text, e in zip(texts, encoded)}

    def _encode_letters(self, stems: list[str]) -> dict[str, bytes]:
        """Encode many runs of letters in one text and cut the ids after each run."""
        found = {}
        for start in range(0, len(stems), WORDS_AT_ONCE):
            some = stems[start:start + WORDS_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
            if len(ends) != len(some):  # a letter that the tokenizer counts as something else
                found |= self._encode_each(some)
                continue
            blob = ids.tobytes()
            found.update((stem, blob[a:b]) for stem, a, b in zip(some, [0, *ends], ends))
        return found


def word_encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition (the text of its JSON file)."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names.

    The driver reads it and Spark sends it along, so executors need no such file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
