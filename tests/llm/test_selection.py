"""Quality rules, the quality model, urls, licences and benchmark passages, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from importlib.resources import files

import numpy as np
import pytest

from tidewater.llm import decontaminate
from tidewater.llm.decontaminate import PassageIndex, find_passages
from tidewater.llm.licence_texts import known_licences
from tidewater.llm.licences import find_licences
from tidewater.llm.quality_model import fit_quality_model
from tidewater.llm.quality_rules import bucket_ratios, judge_quality, with_counts
from tidewater.llm.url_filter import judge_urls, with_address

DOCS = "doc_id long, text string"


def _prose(rng: random.Random, words: int) -> str:
    known = "the river of and ships tide to harbour wind in calm over fishing grounds north sea".split()
    return " ".join(rng.choice(known) + rng.choice(["", "", "s", ","]) for _ in range(words))


def _counts(text: str | None) -> tuple:
    text = text or ""
    found = text.encode().split()
    windows = Counter(zip(found, found[1:], found[2:]))
    inside = {i + j for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(found), sum(len(w.decode()) for w in found), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_counts_match_a_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "one", "a b a b a b", "x\ny\nx\n\n \nx ", "é|ü ß <b>", "a b c d a b c", "\x0b#\x0c$\x1f%"]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in range(2, 60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], DOCS)
    for row in with_counts(docs).collect():
        expected = _counts(row.text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, row.text
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_rules_keep_what_resembles_trusted_text(spark):
    rng = random.Random(1)
    rows = [(i, _prose(rng, 900) + " " + " ".join(f"w{rng.random()}" for _ in range(900))) for i in range(40)]
    rows += [(i, " ".join(f"{w}@@" for w in row[1].split())) for i, row in enumerate(rows[:8], 40)] + [(48, None), (49, "")]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in rows], DOCS + ", n_words int, kept string")
    judged = judge_quality(docs, bucket_ratios(docs, docs.where("doc_id < 30")))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(40))


def test_every_trusted_document_counts(spark):
    docs = spark.range(25_000).selectExpr("id doc_id", "concat('tide ', id % 7) text")
    assert not bucket_ratios(docs, docs).any()


def test_rules_on_an_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert judge_quality(docs, bucket_ratios(docs, docs)).count() == 0


def test_model_tells_held_out_documents_apart():
    rng = random.Random(2)
    good = [_prose(rng, rng.randint(20, 200)) for _ in range(300)]
    bad = [" ".join(f"{w}!!" for w in _prose(rng, 60).upper().split()) for _ in range(150)]
    bad += [" ".join([w] * 9) for w in _prose(rng, 150).split()]
    texts, labels = good + bad, np.array([1] * len(good) + [0] * len(bad))
    order = np.random.default_rng(0).permutation(len(texts))
    fit, held = order[:400], order[400:]
    model = fit_quality_model([texts[i] for i in fit], labels[fit])
    scores = model.scores([texts[i] for i in held])
    assert ((scores >= 0.5) == labels[held]).mean() > 0.95
    assert np.isfinite(model.scores([None, "", "?", "word " * 50_000])).all()


def test_model_without_labels_scores_one_half():
    assert fit_quality_model([], np.array([])).scores(["text", None]).tolist() == [0.5, 0.5]


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("org", "/fr/", "block")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://a.example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://x.net", "x.net", "", None, "allow"),
    ("http://x.net?a=/://b/", "x.net", "", None, "allow"),
    ("x.org/fr/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("https://x.org/fr/a", "x.org", "/fr/a", "org/fr/", "allow"),
    ("https://x.org/FR/a", "x.org", "/FR/a", None, "allow"),
])
def test_urls(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "r"), (1, url, "r")], "page_id long, url string, rule string")
    rows = judge_urls(with_address(pages), spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows.collect()] == [(host, path, rule, verdict)] * 2


def test_long_lists_of_urls_have_no_false_hits(spark):
    listed = spark.range(20_000).selectExpr("concat('h', id, '.test') host", "'/' path", "'block' verdict")
    pages = with_address(spark.range(15_000, 25_000).selectExpr("id page_id", "concat('http://h', id, '.test/p') url"))
    assert judge_urls(pages, listed).where("(page_id < 20000) != (verdict = 'block')").count() == 0


def test_licences(spark):
    known = spark.createDataFrame([("A", "Licensed under the A License, version 2.")], "licence string, text string")
    texts = ["Copyright (c) 2020 X\nLICENSED under the a licence -- Version 2", "prose\nLicensed under the A License, version 2.",
             "Licensed under the A License, version 2, or not.", None, "", "prose\n\nLicensed under the\nA License, version 2\n\nend"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {(r.doc_id, r.licence, r.part) for r in find_licences(docs, known).collect()}
    assert found == {(0, "A", "document"), (0, "A", "line"), (1, "A", "line"), (5, "A", "paragraph")}


def test_whole_licence_files(spark):
    known = spark.createDataFrame(known_licences(), "licence string, text string")
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8")
             for file in files("tidewater.llm").joinpath("licence_files").iterdir()}
    mit = next(text for name, text in known_licences() if name == "MIT" and "WARRANTY" in text).strip()
    apache = texts["Apache-2.0"]
    cases = [*texts.items(), ("MIT", f"MIT License\n\nCopyright (c) 2020 A. Sailor\n\n{mit}\n"), ("MIT", mit),
             ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 A. Sailor")),
             ("Apache-2.0", apache[:apache.index("APPENDIX")]), ("GPL-3.0-only", texts["GPL-3.0-only"].strip().partition("\n")[2]),
             (None, apache.replace("perpetual", "yearly"))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], DOCS)
    found = {r.doc_id: r.licence for r in find_licences(docs, known).where("part = 'document'").collect()}
    assert [found.get(i) for i in range(len(cases))] == [name for name, _ in cases]


def test_passages_are_found_with_edits(spark):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz     "
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    items = [(i, text(rng.randint(40, 300))) for i in range(30)] + [(30, None), (31, "tiny"), (32, "")]
    docs = []
    for i, item in items[:30]:
        edited = " ".join(item.split())
        for _ in range(len(edited) // 25):
            at = rng.randrange(len(edited))
            edited = edited[:at] + rng.choice(["", "q", edited[at] + "z"]) + edited[at + 1:]
        docs += [(i, f"{text(200)} {edited} {text(150)}"), (100 + i, f"{text(200)} {item[:15]} {text(150)}")]
    docs += [(200, None), (201, ""), (202, text(50_000)), (0, docs[0][1])]
    found = find_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert Counter((r.doc_id, r.item_id) for r in rows) == Counter([(i, i) for i in range(30)] + [(0, 0)])
    words = dict(docs)[5].lower().split()
    row = next(r for r in rows if r.doc_id == 5)
    assert set(items[5][1].split()) & set(words[row.first_word:row.last_word + 1])


def test_fragments_at_every_start_and_no_passage_across_documents(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 300)  # several blocks
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    item, other = text(200), text(90)
    length = decontaminate.WINDOW + decontaminate.STEP - 1
    rows = [(i, f"{text(40)} {item[i:i + length]} {text(40)}") for i in range(200 - length + 1)]
    # Neighbouring documents that share an item between them: neither holds enough of it.
    rows += [(500, text(60) + " " + other[:45]), (501, other[45:] + " " + text(60)), (502, "So it is."), (503, "Well, so it is.")]
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    items = spark.createDataFrame([(1, item), (2, other), (3, "so  it is."), (4, None), (5, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_passages(docs, items).collect()}
    assert found == {(i, 1) for i in range(200 - length + 1)} | {(502, 3)}
    assert find_passages(docs.limit(0), items).count() == find_passages(docs, items.limit(0)).count() == 0


def test_no_benchmark_gives_no_passages():
    assert PassageIndex([]).search(b"some text that is long enough").empty
