"""Spelling variants, toxicity and source divergence against plain versions, on texts made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import source_audit, spelling
from tidewater.llm.source_audit import source_divergence
from tidewater.llm.spelling import one_edit_apart, spelling_variants
from tidewater.llm.toxicity import TermAutomaton, fit_toxicity_model, score_toxicity, train_on_labels

DOCS = "doc_id long, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def _variants(texts: list[str | None]) -> set[tuple]:
    uses = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    known = {w: n for w, n in uses.items() if len(w) >= 5 and n >= 3}
    near = defaultdict(list)
    for a, b in combinations(known, 2):
        if _distance(a, b) == 1:
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda x: (-known[x], x)) for w in known if near[w]}
    form = {w: b for w, b in best.items() if known[b] >= 2 * known[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_PAIRS", 7)
    rng = random.Random(8)
    words = ["".join(rng.choice("abÄÿ") for _ in range(rng.randint(4, 8))) for _ in range(400)]
    long = "xy" * 300
    texts = [" ".join(rng.choices(words, weights=range(1, 401), k=30)) + rng.choice([" ", "日", "1"]) for _ in range(200)]
    texts += [None, "", "İı ſ _ 42"] + [long] * 7 + [long[1:], long[:-1] + "z"] * 3 + texts[:5]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    rows = [tuple(r) for r in spelling_variants(docs.repartition(5)).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _variants(texts)


def test_one_edit_by_prefix_and_suffix():
    rng = random.Random(1)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(0, 5))) for _ in range(60)})
    pairs = list(combinations(words, 2))
    sides = [np.array([list(w.encode().ljust(5, b"\0")) for w in side]) for side in zip(*pairs)]
    found = one_edit_apart(*sides, *[np.array([len(w) for w in side]) for side in zip(*pairs)])
    assert found.tolist() == [_distance(a, b) == 1 for a, b in pairs]


def test_no_words_have_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None), (2, "")], DOCS)).count() == 0


def _edits(word: str, term: str) -> int:
    """Edit distance with swaps of neighbouring letters as one edit."""
    rows = [[max(i, j) if not i * j else 0 for j in range(len(term) + 1)] for i in range(len(word) + 1)]
    for i in range(1, len(word) + 1):
        for j in range(1, len(term) + 1):
            rows[i][j] = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (word[i - 1] != term[j - 1]))
            if i > 1 and j > 1 and word[i - 2:i] == term[j - 2:j][::-1]:
                rows[i][j] = min(rows[i][j], rows[i - 2][j - 2] + 1)
    return rows[-1][-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(6)
    terms = sorted({"".join(rng.choice("abc") for _ in range(rng.choice([3, 5, 6, 9]))) for _ in range(12)})
    automaton = TermAutomaton(terms)
    words = ["".join(rng.choice("abcd") for _ in range(rng.randint(0, 11))) for _ in range(3_000)]
    for term in terms * 40:
        at = rng.randrange(1, len(term))
        words.append(term[:at] + rng.choice(["", "d", "dd", term[at] * 2]) + term[at + 1:])
    for word in words:
        # The first letter is held fast, so the rest alone is compared.
        near = [(_edits(word[1:], t[1:]), t) for t in terms if word[:1] == t[0]]
        near = [(n, t) for n, t in near if n <= (len(t) >= 5) + (len(t) >= 9)]
        assert automaton.find(word) == (min(near)[::-1] if near else None), word


def test_stems_and_lookalikes():
    automaton = TermAutomaton(["moron", "grubl*"])
    assert [automaton.find(w) for w in ("m0r0n", "mor0nn", "grublen", "grubl", "grabl", "")] == [
        ("moron", 0), ("moron", 1), ("grubl*", 0), ("grubl*", 0), None, None]


def _marked(rng: random.Random, toxic: bool) -> str:
    words = [rng.choice("tide harbour north wind calm boat river".split()) + rng.choice("abcdefgh") for _ in range(60)]
    for _ in range(3 * toxic):
        words.insert(rng.randrange(60), rng.choice(["moron", "grublen", "grublich", "grublar"]))
    return " ".join(words)


def test_held_out_toxic_texts_are_found():
    rng = random.Random(3)
    labels = np.array([i % 5 == 0 for i in range(900)], dtype=float)
    texts = [_marked(rng, bool(label)) for label in labels]
    model = fit_toxicity_model(texts[:600], labels[:600])
    assert ((model.scores(texts[600:]) >= 0.5) == labels[600:]).mean() > 0.98
    assert "grubl*" in model.odds


def test_quotation_weighs_less_than_abuse():
    model = fit_toxicity_model([], np.zeros(0))
    abuse, misspelled, quoted, clean, null, empty, long = model.scores(
        ["you are an idiot", "you idoit", 'They said that "idiot" is an insult.', "calm seas", None, "", "calm " * 100_000])
    assert min(abuse, misspelled) > 0.5 > quoted > clean == null == empty == long


def test_toxicity_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "you moron", "x"), (1, "you moron", "x"), (2, None, None)], DOCS + ", score string")
    model = train_on_labels(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    rows = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert rows[0].score == rows[1].score > 0.5 > rows[2].score
    assert score_toxicity(docs.limit(0), model).count() == 0


def _divergence(rows: list[tuple], least: int) -> set[tuple]:
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (l, s), c in uses.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for source in groups:
            pairs = [(-sum(abs(p[source][t] - p[other][t]) for t in kept), other) for other in groups if other != source]
            terms = [(q[t] - p[source][t], t) for t in kept if groups[source][t] and p[source][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                found |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("least, cells", [(2, 2_000_000), (2, 40), (10_000, 40)])
def test_divergence_equals_a_plain_count(spark, monkeypatch, least, cells):
    monkeypatch.setattr(source_audit, "_BLOCK_CELLS", cells)
    rng = random.Random(7)
    words = "tide Été ŉ 日本 İs it's a_b HAUL net9".split() + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)]
    rows = [(rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "ß", None]),
             " ".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(200)]
    rows += [("de", "only", None), ("de", "other", ""), ("lone", "x", "tide tide"), *rows[:9]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, count int, term string")
    got = [tuple(r) for r in source_divergence(docs.repartition(3), least_documents=least).collect()]
    assert len(got) == len(set(got)) and set(got) == _divergence(rows, least)


def test_divergence_of_huge_counts_and_no_documents(spark):
    share = spark.range(1).select(F.lit(10**12).alias("n"), F.lit(2 * 10**12).alias("total"), F.lit(2).alias("terms"))
    assert share.select(source_audit._share("n")).first()[0] == 1 + 10**9 * (10**12 + 5) // (2 * 10**12 + 10)
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_texts_are_counted_in_little_memory():
    rng = random.Random(3)  # words made up for the test, nearly all of them distinct
    texts = [" ".join("".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(100)) for _ in range(4_000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    expected = sum(len(t.split()) for t in texts)
    del texts
    tracemalloc.start()
    try:
        assert sum(sum(b["n"].to_pylist()) for b in spelling._counted(5, iter([batch]))) == expected
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()
