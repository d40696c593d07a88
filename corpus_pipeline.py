"""Turns raw documents into packed training sequences, stage by stage.

Each stage gets what the one before it kept, written as Parquet in between, so a
failed run can go on from the last finished stage.

All stages treat null and empty texts alike: they fail the rules of the first stage. Texts
are judged whole, however long. Repeated rows are judged alike; near-duplicates share one
``doc_id`` then and stay or go together. Columns keep their values even if they are named like
one that a stage computes. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import find_passages
from tidewater.llm.jobs import GOOD_SCORE, judged_by_rules, packed_pieces, scored_by_model
from tidewater.llm.near_duplicates import near_duplicate_groups
from tidewater.session import stored
from tidewater.tables import read_table

SIMILAR_PERCENT = 80  # of the five-word shingles of two documents together that both have


def _whole(docs: DataFrame) -> DataFrame:
    """What operators read of ``docs``, with the whole row aside, where no computed column can replace its own."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("_document"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the counts and resemble trusted text."""
    return judged_by_rules(_whole(docs), sf_dir).where("kept").select("_document.*")


def keep_by_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned model finds good."""
    return scored_by_model(_whole(docs), sf_dir).where(F.col("score") >= GOOD_SCORE).select("_document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    copies = near_duplicate_groups(docs, percent=SIMILAR_PERCENT).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    leaked = find_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the remaining documents in the training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_model),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_unleaked),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns what the last one does."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
