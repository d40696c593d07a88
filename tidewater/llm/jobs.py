"""The corpus operators applied to stored tables, as functions of ``(spark, tables_root)``.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html). The tokenizer file is looked for in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import find_passages
from tidewater.llm.language_model import score_texts
from tidewater.llm.licence_texts import known_licences
from tidewater.llm.licences import find_licences
from tidewater.llm.near_duplicates import near_duplicate_groups
from tidewater.llm.packing import pack_pieces, token_pieces
from tidewater.llm.quality_model import score_documents, train_on_documents
from tidewater.llm.quality_rules import bucket_ratios, judge_quality
from tidewater.llm.sharding import assign_shards
from tidewater.llm.source_audit import source_divergence
from tidewater.llm.text import fold
from tidewater.llm.token_lengths import encoded_lengths, length_histogram
from tidewater.llm.tokens import tokenizer_definition
from tidewater.llm.toxicity import score_toxicity, train_on_labels
from tidewater.llm.url_filter import judge_urls, with_address
from tidewater.session import stored
from tidewater.tables import read_table

TOKENIZER = "word_bpe_49k.json"
GOOD_SCORE = 0.7
TOXIC_SCORE = 0.5
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = with_address(read_table(spark, root, "pages").select("page_id", "url"))
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents state as a whole, in a paragraph or in a line."""
    known = spark.createDataFrame(known_licences(), "licence string, text string")
    return find_licences(read_table(spark, root, "documents"), known)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and its place there; the shards' row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, 16).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Token totals and quantiles for every context limit."""
    docs = read_table(spark, root, "documents")
    return length_histogram(encoded_lengths(docs, tokenizer_definition(TOKENIZER)))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of ``docs`` lies in the packed sequences, with the CRC-32 of its token ids."""
    pieces = token_pieces(docs, tokenizer_definition(TOKENIZER)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "pieces"), ["doc_id", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packed_pieces(read_table(spark, root, "documents"))


def judged_by_rules(docs: DataFrame, root: str) -> DataFrame:
    """``docs`` judged by counts and by likeness to the documents labelled as good."""
    trusted = read_table(docs.sparkSession, root, "labels").where("quality = 1")
    raw = read_table(docs.sparkSession, root, "documents")
    return judge_quality(docs, bucket_ratios(raw, trusted))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repeat counts of every document and whether the rules keep it."""
    return judged_by_rules(read_table(spark, root, "documents").select("doc_id", "text"), root).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def _held_out() -> Column:
    """A quarter of the documents, which the quality model never learns from."""
    return fold(F.col("doc_id"), 4) == 2


def scored_by_model(docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with the quality ``score`` of a model trained on the stored labels."""
    spark = docs.sparkSession
    labels = read_table(spark, root, "labels").where(~_held_out())
    return score_documents(docs, train_on_documents(read_table(spark, root, "documents"), labels))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The learned quality of every document."""
    scored = scored_by_model(read_table(spark, root, "documents").select("doc_id", "text"), root)
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold passages of benchmark items, and where."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document; a seventh of them is held out from training."""
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_texts(read_table(spark, root, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out from training."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms typical of each."""
    return source_divergence(read_table(spark, root, "documents"))
