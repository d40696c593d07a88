"""A learned quality score for whole documents.

Words get vectors by random indexing: every word has a sparse random index
vector, and its own vector adds up its index vector and those of its neighbours
in the training texts. A document is the mean of its words' vectors. A network
with one hidden layer turns that into a probability, which is calibrated with a
temperature on labelled documents that the network was not fitted to.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 6_000  # labelled documents that the model is fitted to, at most
VOCABULARY = 20_000
DIMENSIONS = 64
_SIGNS = 4  # entries other than 0 in an index vector
_HIDDEN = 24
_CACHED_WORDS = 500_000
_UNIT = re.compile(r"[^\W_]+|[^\w\s]+|_+")


def _shape(word: str) -> str:
    """What a rare word counts as: its kind of characters and rough length."""
    kind = "0" if word.isdigit() else "!" if not word[0].isalnum() else "x"
    if kind == "x" and not word.islower():
        kind = "XX" if word.isupper() and len(word) > 1 else "Xx"
    return f"\n{kind}{min(len(word).bit_length(), 5)}"


class _Numbers(dict):
    """Numbers of the words of a vocabulary; other words get that of their shape."""

    def __missing__(self, word: str) -> int:
        if len(self) > _CACHED_WORDS:
            for key in [k for k in self if k not in self.fixed]:
                del self[key]
        number = self[word] = self.fixed.get(_shape(word), 0)
        return number

    def __init__(self, fixed: dict[str, int]):
        super().__init__(fixed)
        self.fixed = fixed


def _numbers(text: str | None, known: dict[str, int]) -> np.ndarray:
    """The word numbers of a text. Number 1 stands for a word or pair repeated straight away."""
    units = _UNIT.findall(text or "")
    numbers = np.fromiter(map(known.__getitem__, units), np.int32, len(units))
    again = np.fromiter(map(eq, units, units[1:]), bool, max(len(units) - 1, 0))
    after_next = np.fromiter(map(eq, units, units[2:]), bool, max(len(units) - 2, 0))
    numbers[1:][again] = 1
    numbers[3:][after_next[1:] & after_next[:-1]] = 1
    return numbers


@dataclass
class QualityModel:
    """Word numbers and vectors, the network's weights and the temperature."""

    words: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def __post_init__(self):
        self.known = _Numbers(self.words)

    def __reduce__(self):
        return QualityModel, (self.words, self.vectors, self.centre, self.scale, self.weights, self.temperature)

    def pooled(self, texts: list[str | None]) -> np.ndarray:
        """One row per text: the mean of its word vectors, zeros if it has no words."""
        rows = np.zeros((len(texts), self.vectors.shape[1]), dtype=np.float32)
        for row, text in zip(rows, texts):
            numbers = _numbers(text, self.known)
            if len(numbers):
                uses = np.bincount(numbers, minlength=0)
                met = np.flatnonzero(uses)
                row[:] = uses[met] @ self.vectors[met] / len(numbers)
        return rows

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The calibrated probability that each text has label 1."""
        return 1 / (1 + np.exp(-np.clip(self.logits(self.pooled(texts)) / self.temperature, -50, 50)))


def word_vectors(texts: list[str | None], seed: int = 7) -> tuple[dict[str, int], np.ndarray]:
    """The vocabulary of ``texts`` with its vectors. Rare words share one vector per shape."""
    uses = Counter(unit for text in texts for unit in _UNIT.findall(text or ""))
    common = [word for word, n in uses.most_common(VOCABULARY) if n >= 10]
    shapes = sorted({_shape(word) for word in uses})
    words = {word: i for i, word in enumerate(["\nother", "\nagain", *shapes, *common])}
    rng = np.random.default_rng(seed)
    places = rng.integers(0, DIMENSIONS, (len(words), _SIGNS))
    signs = rng.choice([-1.0, 1.0], (len(words), _SIGNS))
    known, cells = _Numbers(words), len(words) * DIMENSIONS
    sums = np.zeros(cells)
    for start in range(0, len(texts), 500):
        gap = np.full(2, -1, dtype=np.int32)
        row = np.concatenate([x for text in texts[start:start + 500] for x in (_numbers(text, known), gap)])
        for step in (0, 1, 2):
            left, right = row[:len(row) - step], row[step:]
            inside = (left >= 0) & (right >= 0)
            pairs = [(left[inside], right[inside])] + [(right[inside], left[inside])] * bool(step)
            for word, other in pairs:
                for i in range(_SIGNS):
                    sums += np.bincount(word * DIMENSIONS + places[other, i], signs[other, i], cells)
    vectors = sums.reshape(-1, DIMENSIONS)
    return words, (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_quality_model(texts: list[str | None], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit word vectors, the network (four fifths of the rows) and the temperature (the others)."""
    words, vectors = word_vectors(texts, seed)
    model = QualityModel(words, vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), [])
    if not len(texts):  # nothing to learn from: every text scores one half
        model.weights = [np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), np.zeros(())]
        return model
    pooled, labels = model.pooled(texts).astype(float), np.asarray(labels, dtype=float)
    rng = np.random.default_rng(seed)
    fitted = rng.permutation(len(texts)) % 5 > 0
    x, y = pooled[fitted], labels[fitted]
    model.centre, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    weights = [rng.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, _HIDDEN)), np.zeros(_HIDDEN),
               rng.normal(0, _HIDDEN ** -0.5, _HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    x = (x - model.centre) / model.scale
    for step in range(1, 401):  # Adam on all rows at once
        w1, b1, w2, b2 = weights
        hidden = np.tanh(x @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -50, 50))) - y) / len(y)
        back = np.outer(error, w2) * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum()]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            move = first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
            weights[i] = weights[i] - 0.01 * move
    model.weights = weights
    if (~fitted).any():
        logits, held = model.logits(pooled[~fitted]), labels[~fitted]
        losses = {t: np.logaddexp(0, np.where(held > 0.5, -1, 1) * logits / t).mean() for t in np.geomspace(0.25, 8, 60)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def train_on_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                       label: str = "quality") -> QualityModel:
    """Fit a model to at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their key.

    Rows of ``labels`` with a null label are passed over.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select(key, label).orderBy(F.xxhash64(key), key)
              .limit(TRAINING_ROWS))
    rows = docs.select(key, text).join(F.broadcast(chosen), key).orderBy(F.xxhash64(key), key).toPandas()
    return fit_quality_model(rows[text].tolist(), rows[label].to_numpy())


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality; null and empty texts get one too."""
    @F.pandas_udf("double")
    def score(texts):
        return texts.iloc[:0].astype(float) if texts.empty else type(texts)(model.scores(texts.tolist()))

    return docs.withColumn("score", score(F.col(text)))
