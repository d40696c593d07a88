"""Rules that reject poor documents, with built-in Spark functions only.

A document is first held to counts of its words and repeats. What passes is
compared with trusted text: tokens and token pairs are hashed into buckets, and
the mean log-likelihood ratio of a document's buckets under the trusted and the
raw corpus says which of the two it resembles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import bind, words
from tidewater.operators.components import if_small

BUCKETS = 1 << 13
LEAST_RATIO = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = r"[^#*$%&|<>]+"
_TOKENS = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


def _repeated_words(found: Column) -> Column:
    """How many words lie in three-word windows that the array ``found`` holds more than once."""
    windows = F.transform(F.slice(found, F.lit(1), F.greatest(F.size(found) - 2, F.lit(0))), lambda word, i: F.struct(
        F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2)).alias("window"), i.alias("place")))
    places = bind(F.sort_array(windows), lambda sorted_: F.transform(F.filter(sorted_, lambda w, k: (
        w["window"].eqNullSafe(F.get(sorted_, k - 1)["window"]) | w["window"].eqNullSafe(F.get(sorted_, k + 1)["window"])
    )), lambda w: w["place"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.sort_array(places), start, lambda sum_, place: F.struct(
        place.alias("last"), (sum_["n"] + F.least(F.lit(3), place - sum_["last"])).alias("n")), lambda sum_: sum_["n"])


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``.

    Null and blank texts count as no words and fail. Repeated words are those
    inside three-word windows that occur more than once in the text.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(words(F.col(text)), lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.char_length(F.array_join(found, "")).cast("long").alias("word_chars"),
        _repeated_words(found).alias("n_repeat_words")))
    fresh = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = (docs.drop(*fresh).withColumn("_counts", counts)
               .withColumn("n_symbols", F.char_length(F.regexp_replace(value, _SYMBOLS, "")).cast("long"))
               .withColumn("n_dup_lines", bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
               .select("*", "_counts.*").drop("_counts"))
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _with_buckets(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``_buckets``: one number per token and per pair of neighbouring tokens."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_TOKENS), F.lit(0))
    number = lambda *grams: F.pmod(F.xxhash64(*grams), F.lit(BUCKETS)).cast("int")
    return docs.withColumn("_buckets", bind(tokens, lambda found: F.concat(
        F.transform(found, lambda token: number(token)),
        F.transform(F.slice(found, F.lit(2), F.size(found)), lambda token, i: number(F.get(found, i), token)))))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """The log ratio of every bucket's probability in trusted text to that in all of ``docs``.

    ``trusted`` lists the keys of trusted documents. Both corpora are counted
    whole. Buckets are the only thing collected. Texts are shuffled only if the keys
    are too many to be broadcast.
    """
    chosen = trusted.select(key).distinct().withColumn("_trusted", F.lit(1))
    marked = docs.select(key, text).join(if_small(chosen.hint("shuffle_hash")), key, "left")  # texts need no sorting
    rows = (_with_buckets(marked, text).select("_trusted", F.explode("_buckets").alias("bucket")).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("raw"), F.count("_trusted").alias("target")).collect())
    counts = np.ones((2, BUCKETS))
    for bucket, raw, target in rows:
        counts[:, bucket] += raw, target
    log = np.log(counts / counts.sum(axis=1, keepdims=True))
    return log[1] - log[0]


def judge_quality(docs: DataFrame, ratios: np.ndarray, least: float = LEAST_RATIO, text: str = "text") -> DataFrame:
    """``docs`` with the counts of :func:`with_counts`, ``ratio`` and ``kept``.

    ``ratio`` is the mean log-likelihood ratio per token and pair, 0 for a text
    without any. ``kept`` is false for documents that fail the counts or whose
    ratio is below ``least``. Every row is judged alone, so repeated rows agree.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    mean = lambda buckets: F.try_divide(F.aggregate(
        buckets, F.lit(0.0), lambda total, bucket: total + F.get(table, bucket)), F.size(buckets))
    judged = (_with_buckets(with_counts(docs.drop("ratio", "kept"), text), text)
              .withColumn("ratio", F.coalesce(bind(F.col("_buckets"), mean), F.lit(0.0))).drop("_buckets"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))

