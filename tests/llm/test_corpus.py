"""Sharding, token lengths, packing, near-duplicates and language scores against plain versions.

The texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import language_model, linking, near_duplicates
from tidewater.llm.language_model import score_texts
from tidewater.llm.near_duplicates import near_duplicate_groups, shingle_sets, signature
from tidewater.llm.ngram_trie import EliasFano, PairTrie, quantised
from tidewater.llm.packing import pack_pieces, plan_sequences, token_pieces
from tidewater.llm.sharding import assign_shards
from tidewater.llm.text import fold
from tidewater.llm.token_lengths import length_histogram
from tidewater.llm.tokens import tokenizer_definition, word_encoder
from tidewater.session import stored

DOCS = "doc_id long, text string"
ODD = [None, "", " \n ", "One.", "<|endoftext|> a<|endoftext|>b", "ΣΑΣ é é ½ ² ŉ it's 12,5", "日本語 テスト 🎉🎉", "x" * 3000,
       "a b c\x1cd", "end... end!? #tag& </w> w</w>"]


def test_shards_are_even_and_move_little(spark):
    docs = spark.range(5_003).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("clash"))
    before = {r.doc_id: (r.shard, r.slot) for r in assign_shards(docs).collect()}
    sizes = Counter(shard for shard, _ in before.values())
    assert len(before) == 5_003 and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 16
    assert {s: set(range(n)) for s, n in sizes.items()} == {
        s: {slot for shard, slot in before.values() if shard == s} for s in sizes}
    roomy = {r.doc_id: r.shard for r in assign_shards(docs, 16, slack=0.25).collect()}
    grown = {r.doc_id: r.shard for r in assign_shards(docs, 17, slack=0.25).collect()}
    assert max(Counter(roomy.values()).values()) <= math.ceil(1.25 * 5_003 / 16)
    assert sum(roomy[i] != grown[i] for i in roomy) < 0.25 * len(roomy)  # 0.94 by remainder


def test_shards_of_few_repeated_and_no_rows(spark):
    rows = assign_shards(spark.createDataFrame([(1,), (1,), (None,)], "doc_id long"), 2).collect()
    assert sorted((r.shard, r.slot) for r in rows) in ([(0, 0), (0, 1), (1, 0)], [(0, 0), (1, 0), (1, 1)])
    assert assign_shards(spark.createDataFrame([], "doc_id long")).count() == 0


def test_word_by_word_ids_equal_those_of_whole_texts():
    encoder = word_encoder(tokenizer_definition("word_bpe_49k.json"))
    for text, ids in zip(ODD, encoder.encode(ODD)):
        expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text


def test_length_histogram(spark):
    rng = random.Random(3)
    lengths = [0, 0, 1, 1023, 1024, 1025, 9000] + [rng.randint(0, 4000) for _ in range(500)]
    rows = length_histogram(spark.createDataFrame([(x,) for x in lengths], "length long")).collect()
    assert len(rows) == len(set(lengths))
    for r in rows:
        assert (r.documents, r.longer, r.total_tokens) == (
            lengths.count(r.length), sum(x > r.length for x in lengths), sum(lengths))
        assert r.truncated_tokens == sum(min(x, r.length) for x in lengths)
        assert r.share_up_to == pytest.approx(sum(x <= r.length for x in lengths) / len(lengths))
    assert length_histogram(spark.createDataFrame([], "length long")).count() == 0


def test_packing_is_a_round_trip(spark):
    definition, rng = tokenizer_definition("word_bpe_49k.json"), random.Random(5)
    texts = ODD + ["tide " * rng.randint(1, 150) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], DOCS + ", length int")
    pieces = token_pieces(docs, definition, capacity=64).cache()
    rows = pack_pieces(pieces, ["doc_id", "piece"], capacity=64).collect()
    sequences: dict[int, dict[int, int]] = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, {})[r.offset] = r.length
    for places in sequences.values():
        end = 0
        for offset in sorted(places):
            assert offset == end
            end += places[offset]
        assert end <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 64 + 1
    encoder = word_encoder(definition)
    for i, text in enumerate(texts):
        joined = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start))
        assert np.frombuffer(joined, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("n", [0, 1, 30, 5_000, 10_000_000])
def test_plans_place_every_piece(n):
    lengths = np.clip(np.random.default_rng(n).lognormal(6.7, 1, min(n, 20_000)).astype(int), 1, 4096)
    scale = max(1, n // 20_000)
    counts = {int(x): int(c) * scale for x, c in zip(*np.unique(lengths, return_counts=True))}
    plan = plan_sequences(counts, 4096)
    assert plan.groupby("length")["count"].sum().to_dict() == counts
    if n:
        assert (plan["sequence"] + plan["count"]).max() <= 1.01 * lengths.sum() * scale / 4096 + 1


def _groups(rows: list[tuple[int, str | None]], percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        found = (text or "").encode().lower().split()
        sets[i] = {tuple(found[j:j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("task_rows", [None, 10])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, task_rows):
    if task_rows:  # groups larger than a task may hold are compared in blocks
        monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", task_rows)
        monkeypatch.setattr(near_duplicates, "FAMILY_ROWS", task_rows)
    rng = random.Random(8)
    word = lambda: f"w{rng.randint(0, 5_000)}"
    rows = [(i, text) for i, text in enumerate([None, "", "  ", "a", "A", "a b", "a b c d", "a b c d e", "A b\tc d e"])]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 150))]
        for _ in range(rng.randint(1, 12)):
            copy = [word() if rng.random() < 0.01 else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_work_on_a_family_grows_with_its_copies(spark, monkeypatch):
    """Of near copies in groups far above what is compared at once, each gives a few links and is hardly read again."""
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 50)
    monkeypatch.setattr(near_duplicates, "FAMILY_ROWS", 50)
    across, counted, links = linking._across, Counter(), near_duplicates.linked_roots

    def counting(name, function):
        def call(*args):
            rows = function(*args)
            counted[name] += rows.count()
            return rows
        return call

    monkeypatch.setattr(linking, "_across", counting("repeated rows", across))
    monkeypatch.setattr(near_duplicates, "linked_roots", counting("links", links))
    rng = random.Random(5)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(f"x{rng.random()}" if rng.random() < 0.003 else w for w in base)) for i in range(400)]
    assert {r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()} == {0}
    assert counted["links"] < 5 * 400 and counted["repeated rows"] < 400


def test_similar_texts_with_unlike_signatures_are_linked(spark):
    """Of texts that share exactly 80 % of their shingles, pairs whose signatures differ in 14 or 15 values."""
    rows, tries = [], 0
    while len(rows) < 6:
        words = [f"w{tries}x{i}" for i in range(204)]
        pair = [" ".join(words[:184]), " ".join(words[:164] + words[184:])]
        a, b = (np.frombuffer(signature(s), "<u2") for s in shingle_sets(pair))
        if 14 <= (a != b).sum() <= 15:
            rows += [(len(rows) + i, text) for i, text in enumerate(pair)]
        tries += 1
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS), percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(6)}


def test_elias_fano_returns_what_it_got():
    for values in ([0], [0, 0, 5], np.sort(np.random.default_rng(1).integers(0, 1 << 40, 3_000)), np.arange(200) // 90):
        values = np.array(values)
        assert (EliasFano(values)[np.arange(len(values))] == values).all()


def test_trie_knows_its_pairs_only():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 300, 4_000) * 1_000 + rng.integers(0, 900, 4_000))
    contexts, words, counts = keys // 1_000, keys % 1_000, rng.integers(1, 20, len(keys))
    trie = PairTrie(contexts, words, counts)
    asked = rng.integers(0, 330_000, 5_000)
    codes, left_over = trie.look_up(asked // 1_000, asked % 1_000)
    assert ((codes > 0) == np.isin(asked, keys)).all() and ((left_over > 0) == np.isin(asked // 1_000, contexts)).all()
    totals = np.bincount(contexts, counts)
    assert (trie.look_up(contexts, words)[0] == quantised((counts - 0.75) / totals[contexts])).all()


@pytest.mark.parametrize("sizes", [{}, {"batch_rows": 3, "fan_out": 2}])  # without and with merged batches
def test_language_scores_match_plain_counts(spark, sizes):
    rng = random.Random(6)
    texts = [None, "", "unseen words only", "The THE the"] + [
        " ".join(rng.choice("the of a tide ship sea net".split()) for _ in range(rng.randint(1, 80))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    tokens = [(t or "").encode().lower().split() + [b" "] for t in texts]
    learned = [zlib.crc32(str(i).encode()) % 7 != 2 for i in range(len(texts))]
    single, pairs = Counter(), Counter()
    for row, learn in zip(tokens, learned):
        if learn:
            single.update(row)
            pairs.update(zip([b" ", *row], row))
    followers, total = Counter(a for a, _ in pairs), sum(single.values())
    alone = lambda w: (single[w] + 1) / (total + len(single) + 1)
    after = lambda a, w: (max(pairs[a, w] - 0.75, 0) + 0.75 * followers[a] * alone(w)) / single[a] if single[a] else alone(w)
    for r in score_texts(docs, fold(F.col("doc_id"), 7) != 2, **sizes).collect():
        row = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(row), sum(single[w] > 0 for w in row), total)
        assert r.base_score == pytest.approx(sum(math.log10(alone(w)) for w in row))
        exact = sum(math.log10(after(a, w)) for a, w in zip([b" ", *row], row))
        assert abs(r.score - exact) <= 0.02 * len(row)  # codes are in steps of 0.035


def test_exchanged_rows_grow_with_the_batches(spark, monkeypatch):
    written = Counter()

    def counted(df, label):
        table = stored(df, label)
        written[label] += table.count()
        return table

    monkeypatch.setattr(language_model, "stored", counted)
    rows = []
    for n in (100, 200):
        docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(
            F.sequence(F.lit(1), F.lit(60)), lambda i: F.hex(F.pmod(F.xxhash64("id", i), F.lit(500))))).alias("text"))
        written.clear()
        score_texts(docs, F.lit(True), batch_rows=1, fan_out=4)
        assert written["text-batches"] == n
        rows.append(sum(written.values()))
    assert rows[1] <= 2.2 * rows[0]


def test_successors_of_a_frequent_word_go_to_many_shards():
    successors = np.arange(50_000)
    for count, most in ((500_000, 1_000), (10, 50_000)):  # of a million words
        shards = language_model._pair_shards(64, 1_000_000, np.full(50_000, count), np.full(50_000, 7), successors)
        assert np.bincount(shards).max() <= most
        assert (len(np.unique(shards)) == 1) == (count == 10)


def test_language_scores_of_an_empty_table(spark):
    assert score_texts(spark.createDataFrame([], DOCS), F.lit(True)).count() == 0
