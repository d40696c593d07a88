"""Log probabilities of whole texts under a word-pair model of the corpus.

Documents are packed into batches, each with its own list of distinct words.
A batch asks the shards of the vocabulary for its words' counts, then the shards
of the pair trie for its distinct word pairs. Shards add up what the training
documents of all batches send and answer every batch, so nothing is gathered in
one place, and a word costs one entry per batch however often it occurs. The
pairs of a frequent context are dealt to several shards by their second word;
what these shards count of its distinct successors is added up before scoring.

A batch sends at most ``FAN_OUT`` rows, each to a column of shards. Where a column
has several shards, as many batches are merged and go on as one, again with at most
``FAN_OUT`` rows, until a column is one shard. So rows grow with the batches alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.hashing import hashed_words
from tidewater.llm.ngram_trie import DISCOUNT, PROBABILITY, PairTrie
from tidewater.session import stored

BATCH_ROWS = 2_000
BATCHES_PER_SHARD = 4
FAN_OUT = 64  # rows that a batch sends at most
PARTS_PER_SHARD = 4  # a context is split if it holds more than one of these parts of a shard's mean share
_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
_ZSTD = pa.Codec("zstd", compression_level=1)

_BATCH = "batch long, keys binary, training binary, lengths binary, tokens binary, words binary"
_WORDS_ASKED = "shard int, batch long, words binary, counts binary"  # shard: here also a column of shards
_WORDS_ANSWERED = "batch long, shard int, counts binary, numbers binary, types long, total long, known long"
_PAIRS_ASKED = "shard int, batch long, contexts binary, totals binary, sizes binary, words binary, counts binary"
_PAIRS_ANSWERED = "batch long, shard int, codes binary, left_over binary, split binary, successors binary"


def _bytes(values: np.ndarray) -> bytes:
    """Compressed numbers. All lowest bytes come first, so that the rarely used high ones cost little."""
    raw = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + _ZSTD.compress(raw, asbytes=True)


def _array(cell: pa.Scalar, kind: str) -> np.ndarray:
    data = cell.as_py()
    raw = np.frombuffer(_ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True), np.uint8)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(raw.reshape(size, len(raw) // size).T).view(kind).ravel()


def _row(schema: str, *values) -> pa.RecordBatch:
    names, kinds = zip(*[field.split() for field in schema.split(", ")])
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    cells = [_bytes(v) if isinstance(v, np.ndarray) else v for v in values]
    return pa.RecordBatch.from_arrays([pa.array([c], types[k]) for c, k in zip(cells, kinds)], list(names))


def _table(schema: str, rows: list[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(rows) if rows else pa.Table.from_batches([_row(schema, *[None] * len(schema.split(", ")))]).slice(1)


def _packed(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_BATCH`` rows of up to ``size`` texts: keys, which of them train, tokens per text, and tokens as places in ``words``."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            texts = []
            for words, bounds in hashed_words(part.column(1).to_pylist()):
                texts += [x for a, b in zip(bounds[:-1], bounds[1:]) for x in (words[a:b], np.array([_END]))]
            lengths = np.array([len(x) for x in texts], np.int32).reshape(-1, 2).sum(axis=1, dtype=np.int32)
            words, tokens, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which compress well
            words, tokens = words[order], np.argsort(order)[tokens]
            yield _row(_BATCH, uuid.uuid4().int >> 65, part.column(0).to_numpy(),
                       part.column(2).to_numpy(zero_copy_only=False), lengths, tokens.astype("<i4"), words)


def _words_by(shard: np.ndarray, batch: int, words: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for s in np.unique(shard):
        here = shard == s
        yield _row(_WORDS_ASKED, int(s), batch, words[here], counts[here].astype("<i4"))


def _ask_words(shards: int, columns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for i in range(rows.num_rows):
            batch, _, training, lengths, tokens, words = (rows.column(c)[i] for c in range(6))
            words, lengths = _array(words, "<u8"), _array(lengths, "<i4")
            tokens, learned = _array(tokens, "<i4"), np.repeat(_array(training, "?"), lengths)
            counts = np.bincount(tokens[learned], minlength=len(words))
            yield from _words_by(words % np.uint64(shards) % np.uint64(columns), batch.as_py(), words, counts)


def _merged_words(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct words that some batches ask for, their counts, and where each batch's words are among them."""
    words = [_array(x, "<u8") for x in asked.column("words")]
    known, place = np.unique(np.concatenate(words), return_inverse=True)
    counts = np.bincount(place, np.concatenate([_array(x, "<i4") for x in asked.column("counts")])).astype(np.int64)
    return known, counts, np.split(place, np.cumsum([len(x) for x in words])[:-1])


def _merge_words(shards: int, columns: int, asked: pa.Table) -> pa.Table:
    words, counts, _ = _merged_words(asked)
    return _table(_WORDS_ASKED, list(_words_by(words % np.uint64(shards) % np.uint64(columns), asked.column("lane")[0].as_py(),
                                              words, counts)))


def _share_words(shards: int, columns: int, asked: pa.Table, answers: pa.Table) -> pa.Table:
    """Answers to merged batches, taken apart for each batch."""
    words, _, places = _merged_words(asked)
    counts, numbers = _word_facts(words % np.uint64(shards) % np.uint64(columns), answers)
    return _table(_WORDS_ANSWERED, [
        _row(_WORDS_ANSWERED, batch.as_py(), column.as_py(), counts[at], numbers[at], None, None, None)
        for batch, column, at in zip(asked.column("batch"), asked.column("shard"), places)])


def _answer_words(shards: int, asked: pa.Table) -> pa.Table:
    """Each word's count over all batches and its number: gapless ranks, times shards, plus the shard."""
    shard = asked.column("shard")[0].as_py()
    known, counts, places = _merged_words(asked)
    numbers = np.arange(len(known)) * shards + shard
    return _table(_WORDS_ANSWERED, [
        _row(_WORDS_ANSWERED, batch.as_py(), shard, counts[at], numbers[at], int((counts > 0).sum()), int(counts.sum()),
             len(known))
        for batch, at in zip(asked.column("batch"), places)])


def _word_facts(shard: np.ndarray, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Counts and numbers of words, put together from the answers; ``shard`` says who answers for each word."""
    counts, numbers = np.zeros(len(shard), np.int64), np.zeros(len(shard), np.int64)
    for s, c, n in zip(answers.column("shard"), answers.column("counts"), answers.column("numbers")):
        here = shard == s.as_py()
        counts[here], numbers[here] = _array(c, "<i8"), _array(n, "<i8")
    return counts, numbers


def _batch_facts(shards: int, columns: int, batch: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words = _array(batch.column("words")[0], "<u8")
    return _word_facts(words % np.uint64(shards) % np.uint64(columns), answers)


def _pairs(batch: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A batch's distinct pairs of places in ``words`` and each token's pair. A text's first context is the end."""
    tokens = _array(batch.column("tokens")[0], "<i4").astype(np.int64)
    words = _array(batch.column("words")[0], "<u8")
    contexts = np.concatenate([np.flatnonzero(words == _END), tokens[:-1]])
    pairs, at = np.unique(contexts * len(words) + tokens, return_inverse=True)
    return pairs // len(words), pairs % len(words), at, tokens


def _parts(shards: int, total: int, counts: np.ndarray) -> np.ndarray:
    """Over how many shards the successors of words with these ``counts`` are dealt."""
    return np.minimum(counts * (PARTS_PER_SHARD * shards) // max(total, 1) + 1, shards)


def _pair_shards(shards: int, total: int, counts: np.ndarray, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The shard of each pair of word numbers; ``counts`` are those of the contexts."""
    return (contexts + words % _parts(shards, total, counts)) % shards


def _pairs_by(shard: np.ndarray, batch: int, kind: str, contexts: np.ndarray, totals: np.ndarray, words: np.ndarray,
              counts: np.ndarray) -> pa.Table:
    """Requests for pairs that lie together by context; ``totals`` are the counts of the contexts."""
    rows = []
    for s in np.unique(shard):
        here = np.flatnonzero(shard == s)
        first = np.flatnonzero(np.diff(contexts[here], prepend=-1))
        rows.append(_row(_PAIRS_ASKED, int(s), batch, contexts[here[first]], totals[here[first]],
                         np.diff(np.append(first, len(here))).astype("<i4"), words[here].astype(kind), counts[here].astype("<i4")))
    return _table(_PAIRS_ASKED, rows)


def _ask_pairs(shards: int, columns: int, total: int, kind: str, batch: pa.Table, answers: pa.Table) -> pa.Table:
    totals, numbers = _batch_facts(shards, columns, batch, answers)
    contexts, words, at, _ = _pairs(batch)
    learned = np.repeat(_array(batch.column("training")[0], "?"), _array(batch.column("lengths")[0], "<i4"))
    counts = np.bincount(at[learned], minlength=len(words))
    totals, contexts, words = totals[contexts], numbers[contexts], numbers[words]
    shard = _pair_shards(shards, total, totals, contexts, words) % columns
    return _pairs_by(shard, batch.column("batch")[0].as_py(), kind, contexts, totals, words, counts)


def _merged_pairs(kind: str, asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct pairs that some batches ask for: contexts, their counts, words, counts of
    the pairs, and where each batch's pairs are among them."""
    contexts = np.concatenate([np.repeat(_array(c, "<i8"), _array(n, "<i4"))
                               for c, n in zip(asked.column("contexts"), asked.column("sizes"))])
    totals = np.concatenate([np.repeat(_array(t, "<i8"), _array(n, "<i4"))
                             for t, n in zip(asked.column("totals"), asked.column("sizes"))])
    words = [_array(x, kind).astype(np.int64) for x in asked.column("words")]
    cuts, words = np.cumsum([len(x) for x in words])[:-1], np.concatenate(words)
    known, first, context = np.unique(contexts, return_index=True, return_inverse=True)
    size = int(words.max()) + 1
    pairs, place = np.unique(context * size + words, return_inverse=True)
    counts = np.bincount(place, np.concatenate([_array(x, "<i4") for x in asked.column("counts")])).astype(np.int64)
    context = pairs // size
    return known[context], totals[first][context], pairs % size, counts, np.split(place, cuts)


def _merge_pairs(shards: int, total: int, kind: str, columns: int, asked: pa.Table) -> pa.Table:
    contexts, totals, words, counts, _ = _merged_pairs(kind, asked)
    shard = _pair_shards(shards, total, totals, contexts, words) % columns
    return _pairs_by(shard, asked.column("lane")[0].as_py(), kind, contexts, totals, words, counts)


def _share_pairs(shards: int, total: int, kind: str, columns: int, asked: pa.Table, answers: pa.Table) -> pa.Table:
    """Answers to merged batches, taken apart for each batch."""
    contexts, totals, words, _, places = _merged_pairs(kind, asked)
    codes, left_over = _pair_facts(_pair_shards(shards, total, totals, contexts, words) % columns, answers)
    return _table(_PAIRS_ANSWERED, [
        _row(_PAIRS_ANSWERED, batch.as_py(), column.as_py(), codes[at], left_over[at], None, None)
        for batch, column, at in zip(asked.column("batch"), asked.column("shard"), places)])


def _pair_facts(shard: np.ndarray, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Codes of pairs and of what their contexts leave over; ``shard`` says who answers for each pair."""
    codes, left_over = np.zeros(len(shard), np.uint8), np.zeros(len(shard), np.uint8)
    for s, c, o in zip(answers.column("shard"), answers.column("codes"), answers.column("left_over")):
        here = shard == s.as_py()
        codes[here], left_over[here] = _array(c, "u1"), _array(o, "u1")
    return codes, left_over


def _answer_pairs(shards: int, total: int, kind: str, asked: pa.Table) -> pa.Table:
    """Build this shard's trie from what the training texts hold and look up each distinct pair once.

    A row without a batch tells how many successors this shard has of contexts that are split.
    """
    shard = asked.column("shard")[0].as_py()
    contexts, totals, words, counts, places = _merged_pairs(kind, asked)
    totals_of = lambda some: totals[np.searchsorted(contexts, some)]
    learned = counts > 0
    trie = PairTrie(contexts[learned], words[learned], counts[learned], totals_of)
    split = _parts(shards, total, totals_of(trie.contexts)) > 1
    codes, left_over = trie.look_up(contexts, words)
    return _table(_PAIRS_ANSWERED, [
        _row(_PAIRS_ANSWERED, None, shard, None, None, trie.contexts[split], trie.sizes[split]),
        *[_row(_PAIRS_ANSWERED, batch.as_py(), shard, codes[at], left_over[at], None, None)
          for batch, at in zip(asked.column("batch"), places)]])


def _split_contexts(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """The sorted contexts that are split, and the distinct successors of each in all shards."""
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    contexts, successors = (np.concatenate([_array(pa.scalar(bytes(row[i])), "<i8") for row in rows]) for i in (0, 1))
    known, at = np.unique(contexts, return_inverse=True)
    return known, np.bincount(at, successors, len(known)).astype(np.int64)


def _score(key: str, shards: int, columns: int, types: int, total: int, split: tuple[np.ndarray, np.ndarray],
           batch: pa.Table, answers: pa.Table) -> pa.Table:
    told = answers.column("codes").is_valid()
    counts, numbers = _batch_facts(shards, columns, batch, answers.filter(answers.column("counts").is_valid()))
    contexts, words, at, tokens = _pairs(batch)
    shard = _pair_shards(shards, total, counts[contexts], numbers[contexts], numbers[words])
    codes, left_over = _pair_facts(shard % columns, answers.filter(told))
    single = (counts + 1) / (total + types + 1)
    left = np.where(left_over > 0, PROBABILITY[left_over], 1.0)
    of_split = np.flatnonzero(np.isin(numbers[contexts], split[0]))
    successors = split[1][np.searchsorted(split[0], numbers[contexts[of_split]])]
    left[of_split] = DISCOUNT * successors / counts[contexts[of_split]]
    pair = np.log10(np.minimum(PROBABILITY[codes] + left * single[words], 1.0))
    lengths = _array(batch.column("lengths")[0], "<i4").astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    return pa.table({
        key: pa.array(_array(batch.column("keys")[0], "<i8")), "n_tokens": pa.array(lengths),
        "n_known": pa.array(np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts)),
        "train_tokens": pa.array(np.full(len(lengths), total)),
        "base_score": pa.array(np.add.reduceat(np.log10(single)[tokens], starts)),
        "score": pa.array(np.add.reduceat(pair[at], starts))})


def _shards(wanted: int, fan_out: int) -> int:
    """At least ``wanted`` shards: a power of ``fan_out``, times a number up to ``fan_out``."""
    columns = fan_out
    while columns * fan_out < wanted:
        columns *= fan_out
    return -(-wanted // columns) * columns if wanted > fan_out else fan_out


def _exchange(asked: DataFrame, batches: int, columns: int, shards: int, fan_out: int, merge: Callable, answer: Callable,
              share: Callable, name: str) -> tuple[DataFrame, DataFrame]:
    """What the shards answer, and the same for each batch that asked.

    ``asked`` names columns: shard ``s`` is in column ``s % columns``. Where a column has
    several shards, batches are merged, dealt to narrower columns, and their answers taken apart.
    """
    schema = {"words": (_WORDS_ASKED, _WORDS_ANSWERED), "pairs": (_PAIRS_ASKED, _PAIRS_ANSWERED)}[name]
    if columns == shards:
        answers = stored(asked.groupBy("shard").applyInArrow(answer, schema[1]), f"{name}-answers")
        return answers, answers.where("batch IS NOT NULL")
    narrower = min(columns * fan_out, shards)
    lanes = -(-batches // (narrower // columns))
    lane = F.col("shard").cast("long") * lanes + F.pmod("batch", F.lit(lanes))
    asked = stored(asked.withColumn("lane", lane), f"{name}-asked")
    merged = asked.groupBy("lane").applyInArrow(lambda rows: merge(narrower, rows), schema[0])
    answers, told = _exchange(merged, lanes, narrower, shards, fan_out, merge, answer, share, name)
    shared = asked.groupBy("lane").cogroup(told.groupBy("batch")).applyInArrow(
        lambda rows, told: share(narrower, rows, told), schema[1])
    return answers, stored(shared, f"{name}-shared")


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", batch_rows: int = BATCH_ROWS,
                fan_out: int = FAN_OUT) -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` for each document.

    Tokens are a text's words, A-Z lower-cased, and one end. The model learns from
    the documents for which ``training`` is true. ``base_score`` is the log10
    probability of the tokens one by one with one added to every count, and
    ``score`` that of each token after the one before it, with absolute discounting
    that falls back on the former. Null and empty texts are an end alone. Keys are
    integers; repeated rows count and are scored one by one. Texts are read whole, however
    long. Smaller ``batch_rows`` need less memory but exchange more.
    """
    rows = docs.select(F.col(key).cast("long").alias(key), text, F.coalesce(training, F.lit(False)).alias("_training"))
    batches = stored(rows.mapInArrow(partial(_packed, batch_rows), _BATCH), "text-batches")
    n = batches.count()
    shards = _shards(n // BATCHES_PER_SHARD, fan_out)
    answers, words = _exchange(
        batches.mapInArrow(partial(_ask_words, shards, fan_out), _WORDS_ASKED), n, fan_out, shards, fan_out,
        partial(_merge_words, shards),
        lambda asked: _answer_words(shards, asked), partial(_share_words, shards), "words")
    types, total, known = answers.select("shard", "types", "total", "known").distinct().agg(
        *[F.coalesce(x, F.lit(0)) for x in (F.sum("types"), F.sum("total"), F.max("known"))]).first()
    kind = "<u4" if known * shards < 1 << 32 else "<u8"
    asked = batches.groupBy("batch").cogroup(words.groupBy("batch")).applyInArrow(
        lambda batch, told: _ask_pairs(shards, fan_out, total, kind, batch, told), _PAIRS_ASKED)
    answers, pairs = _exchange(
        asked, n, fan_out, shards, fan_out, partial(_merge_pairs, shards, total, kind),
        lambda asked: _answer_pairs(shards, total, kind, asked),
        partial(_share_pairs, shards, total, kind), "pairs")
    split = _split_contexts(answers.where("batch IS NULL").select("split", "successors").collect())
    told = words.drop("types", "total", "known").unionByName(
        pairs.drop("split", "successors"), allowMissingColumns=True)
    return batches.groupBy("batch").cogroup(told.groupBy("batch")).applyInArrow(
        lambda batch, told: _score(key, shards, fan_out, types, total, split, batch, told),
        f"`{key}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
