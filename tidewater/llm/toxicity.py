"""A toxicity score from abusive terms, misspelled ones included, and the words around them.

The terms form a trie. The Levenshtein automata of all terms run through it
together: a state holds every place in the trie that a word may have reached, with
the edits it took. States are made when a word first needs them, so most words end
after a few letters. Each term found is then weighed by its context: inside quotation
marks or beside a word of reporting it is likely a quotation, beside an address it is
likely abuse.

Terms are a short list of insults and the words and word stems that labelled texts show
to go with toxicity. How many terms a text has, in all and for its length, is turned into
a probability on the same labels.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 6_000  # labelled documents that the model is fitted to, at most
WINDOW = 6  # words on either side of a term
MISSPELLED, QUOTED, REPORTED, ADDRESSED = -1.0, -4.0, -2.0, 1.0  # what each adds to a term's log odds
_SURE = math.log(100)
_STEM = 4  # letters at least
_CACHED_WORDS = 500_000

INSULTS = """
    asshole bastard bitch cretin dickhead disgusting dumbass fuckface idiot imbecile loser moron pathetic retard
    scumbag stupid trash worthless
    arschloch dummkopf hurensohn missgeburt schlampe schwachkopf vollidiot wichser
    abruti connard connasse crétin enculé imbécile ordure salaud salope
    cabrón estúpido gilipollas hijueputa imbécil pendejo subnormal
""".split()
REPORTING = set("""
    said says say saying called calls calling quote quoted quotes wrote writes word words term insult insults remark
    sagte sagt nannte wort wörter zitat schrieb beleidigung
    dit disait appelé mot mots insulte écrit
    dijo dice llamó palabra palabras insulto escribió
""".split())
ADDRESS = set("you your you're youre ur u du dich dein deine ihr euch tu toi ton vous tú ti usted eres".split())
_LOOKALIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_UNIT = re.compile(r"[^\W_][\w@$*’']*|[\"“”„«»]")
_QUOTES = set("\"“”„«»")


class TermAutomaton:
    """Finds the term that a word is, or is a misspelling of.

    A term that ends in ``*`` is a stem: words that begin with it are meant. Other terms of five letters and more may have one edit (a letter inserted, deleted,
    replaced, or swapped with the next) after the first letter, those of nine and more two. Digits
    and signs that look like a letter count as that letter.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed, self.term = [0], [None]  # the edits that some term below a node may have
        for term in terms:
            node, edits = 0, 0 if term.endswith("*") else (len(term) >= 5) + (len(term) >= 9)
            for letter in term.rstrip("*"):
                self.allowed[node] = max(self.allowed[node], edits)
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                    self.term.append(None)
                node = self.children[node][letter]
            self.allowed[node], self.term[node] = max(self.allowed[node], edits), (term, edits)
        self._clear()

    def _clear(self) -> None:
        self.states: dict[frozenset, dict] = {}
        self.start = self._state({(0, 0, "")})

    def _state(self, places: set[tuple]) -> dict:
        """The state of ``places`` (node, edits, letter still owed by a swap) and all that skipping letters reaches."""
        left, least = list(places), {}
        while left:
            node, edits, owed = left.pop()
            if edits > self.allowed[node] or least.get((node, owed), 99) <= edits:
                continue
            least[node, owed] = edits
            if node and not owed:
                left += [(child, edits + 1, "") for child in self.children[node].values()]
        key = frozenset((node, edits, owed) for (node, owed), edits in least.items())
        if key not in self.states:
            ends = [(edits, self.term[node][0]) for node, edits, owed in key
                    if not owed and self.term[node] and edits <= self.term[node][1]]
            self.states[key] = {"": min(ends, default=None), None: key} if key else {}
        return self.states[key]

    def _step(self, state: dict, sign: str) -> dict:
        letters, reached = _LOOKALIKE.get(sign, "") + sign, set()
        for node, edits, owed in state[None]:
            if owed:
                reached |= {(node, edits, "")} if owed in letters else set()
                continue
            if not node:
                reached |= {(child, 0, "") for letter, child in self.children[0].items() if letter in letters}
                continue
            stem = self.term[node] and self.term[node][0].endswith("*")
            reached.add((node, edits if stem else edits + 1, ""))
            for letter, child in self.children[node].items():
                reached.add((child, edits + (letter not in letters), ""))
                reached |= {(below, edits + 1, letter) for after, below in self.children[child].items() if after in letters}
        state[sign] = following = self._state(reached)
        return following

    def find(self, word: str) -> tuple[str, int] | None:
        """The term with the fewest edits (ties: the first in the alphabet) and their number."""
        if len(self.states) > 50_000:
            self._clear()
        state = self.start
        for sign in word:
            if not state:
                return None
            state = state.get(sign) or (self._step(state, sign) if sign not in state else {})
        end = state.get("")
        return end and (end[1], end[0])


class _Weights(dict):
    """The log odds of words by what the automaton finds; 0 for words that are no term."""

    def __init__(self, automaton: TermAutomaton, odds: dict[str, float], harmless: set[str]):
        super().__init__()
        self.automaton, self.odds, self.harmless = automaton, odds, harmless

    def __missing__(self, word: str) -> float:
        if len(self) > _CACHED_WORDS:
            self.clear()
        plain = word.lower().rstrip("'’*$@")
        found = None if plain in self.harmless else self.automaton.find(plain)
        weight = self[word] = self.odds[found[0]] + MISSPELLED * found[1] if found else 0.0
        return weight


class ToxicityModel:
    """Terms with their log odds, words that only look like terms, and the calibration."""

    def __init__(self, odds: dict[str, float], harmless: set[str] = frozenset(),
                 calibration: tuple[float, float, float] = (-3.0, 3.0, 1.0)):
        self.odds, self.harmless, self.calibration = odds, harmless, calibration
        self.weights = _Weights(TermAutomaton(sorted(odds)), odds, harmless)

    def __reduce__(self):
        return ToxicityModel, (self.odds, self.harmless, self.calibration)

    def evidence(self, text: str | None) -> tuple[float, float]:
        """How many of the text's terms are likely meant as abuse, and how many per hundred words, as logarithms."""
        units = _UNIT.findall(text or "")
        weights, abuse = self.weights, 0.0
        for at in [i for i, weight in enumerate(map(weights.__getitem__, units)) if weight]:
            before, after = units[max(at - WINDOW, 0):at], units[at + 1:at + 1 + WINDOW]
            around = {unit.lower() for unit in before + after}
            odds = (weights[units[at]] + QUOTED * bool(_QUOTES & set(before) and _QUOTES & set(after))
                    + REPORTED * bool(REPORTING & around) + ADDRESSED * bool(ADDRESS & around))
            abuse += 1 / (1 + math.exp(-odds))
        return math.log1p(abuse), math.log1p(100 * abuse / max(len(units), 1))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        found = np.array([self.evidence(text) for text in texts], dtype=float).reshape(-1, 2)
        return 1 / (1 + np.exp(-(self.calibration[0] + found @ self.calibration[1:])))


def _uses(texts: list[str | None], labels: np.ndarray) -> dict[str, np.ndarray]:
    """For each word, after how many different words it comes in clean and in toxic texts.

    Uses after the same word count once, so that copies of a text are no further evidence.
    """
    number: dict[str, int] = defaultdict(lambda: len(number))
    pairs = []
    for text, label in zip(texts, labels.tolist()):
        units = np.array([number[unit] for unit in ["", *_UNIT.findall((text or "").lower())]], np.int64)
        pairs.append(((units[:-1] << 32) + units[1:]) * 2 + int(label))
    pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    counts = np.bincount(pairs % (1 << 33), minlength=2 * len(number)).reshape(-1, 2)
    return dict(zip(number, counts))


def _term_odds(uses: dict[str, np.ndarray]) -> dict[str, float]:
    """Log odds of toxicity for the listed insults and for words and stems surely more frequent in toxic texts.

    Of stems that begin alike, the one that tells most about toxicity is taken, as a
    plain word if it mostly stands alone.
    """
    stems: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(2))
    for word, counts in uses.items():
        for end in range(_STEM, len(word) + 1):
            stems[word[:end]] += counts
    share = (sum(c[1] for c in uses.values()) + 1) / (sum(c.sum() for c in uses.values()) + 2)
    found = []
    for stem, (clean, toxic) in stems.items():
        precision = (toxic + 0.5) / (clean + toxic + 1)
        if precision > max(0.5, share):
            surprise = toxic * math.log(precision / share) + clean * math.log((1 - precision) / (1 - share))
            if surprise > math.log(len(stems)) + _SURE:
                found.append((surprise, len(stem), stem, precision))
    odds, taken = {}, set()
    for _, _, stem, precision in sorted(found, reverse=True):
        beginnings = {stem[:end] for end in range(_STEM, len(stem) + 1)}
        if stem not in taken and not beginnings & odds.keys() and not beginnings & {t.rstrip("*") for t in odds}:
            taken |= beginnings
            alone = sum(uses.get(stem, stems[""])) > 0.9 * sum(stems[stem])
            odds[stem if alone else f"{stem}*"] = min(math.log(precision / (1 - precision)), 4.0)
    for word in INSULTS:
        clean, toxic = uses.get(word, (0, 0))
        if toxic + 5 > clean and not any(f"{word[:end]}*" in odds for end in range(_STEM, len(word) + 1)):
            odds.setdefault(word, math.log((toxic + 5.5) / (clean + 0.5)))
    return odds


def fit_toxicity_model(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """Learn terms, then which words merely resemble them, then the calibration; labels are 0 and 1."""
    uses = _uses(texts, labels)
    odds = _term_odds(uses)
    automaton = TermAutomaton(sorted(odds))
    alike = {word for word, (clean, toxic) in uses.items() if clean >= toxic and (automaton.find(word) or ("", 0))[1]}
    model = ToxicityModel(odds, alike)
    rows = np.array([(1.0, *model.evidence(text)) for text in texts]).reshape(-1, 3)
    weights = prior = np.array(model.calibration)
    for _ in range(30):  # Newton steps; the prior decides where labels say nothing
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (p - labels) + (weights - prior)
        weights = weights - np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.eye(3), slope)
    model.calibration = tuple(weights.tolist())
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "toxic") -> ToxicityModel:
    """Fit a model to at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their key.

    Rows with a null label are passed over. Without labels the listed insults alone decide.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(key, label).orderBy(F.xxhash64(key), key, label).limit(TRAINING_ROWS)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).orderBy(F.xxhash64(key), key, text, label).limit(TRAINING_ROWS)
    found = rows.select(text, F.col(label).cast("int").alias(label)).toPandas()
    return fit_toxicity_model(found[text].tolist(), found[label].to_numpy(dtype=float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic, in place of any column of that name.

    Texts are read whole, however long. Null and empty texts have no terms and get the
    score of a text without any. Every row is scored alone, so repeated rows agree.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()), dtype=float)

    return docs.withColumn("score", score(F.col(text)))
