"""Exact totals and quantiles of encoded document lengths for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tokens import word_encoder
from tidewater.session import stored

BAND = 1024


def encoded_lengths(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """One row ``length`` per document: its number of tokens, 0 for null or blank text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                texts = batch.column(0).slice(start, 500).to_pylist()
                lengths = [len(ids) // 4 for ids in encoder.encode(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])

    return docs.select(text).mapInArrow(measure, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length with what a context limit of that length means.

    ``documents`` have exactly this length and ``longer`` exceed it;
    ``share_up_to`` is the share of documents no longer than it, from which any
    quantile can be read; ``total_tokens`` counts the corpus;
    ``truncated_tokens`` counts what is left if every document is cut at
    ``length``. For limits between two rows, interpolate ``truncated_tokens``
    linearly: it is exact, because no document ends between them.

    Suffix sums run inside bands of lengths, then over the bands, so no task
    gets all lengths. An empty table gives no rows.
    """
    once = stored(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")), "length-counts")
    counts = (once
              .withColumn("tokens", F.col("length") * F.col("documents"))
              .withColumn("_band", F.floor(F.col("length") / BAND)))
    beyond = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = counts.groupBy("_band").agg(F.sum("documents").alias("_n"), F.sum("tokens").alias("_t"))
    bands = bands.select("_band", F.coalesce(F.sum("_n").over(beyond), F.lit(0)).alias("_longer"),
                         F.coalesce(F.sum("_t").over(beyond), F.lit(0)).alias("_longer_tokens"),
                         F.sum("_n").over(everywhere).alias("_all"), F.sum("_t").over(everywhere).alias("total_tokens"))
    above = Window.partitionBy("_band").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("_longer") + F.coalesce(F.sum("documents").over(above), F.lit(0))
    longer_tokens = F.col("_longer_tokens") + F.coalesce(F.sum("tokens").over(above), F.lit(0))
    return (counts.join(bands, "_band").withColumn("longer", longer).withColumn("_beyond", longer_tokens)
            .select("length", "documents", "tokens", "longer",
                    ((F.col("_all") - F.col("longer")) / F.col("_all")).alias("share_up_to"), "total_tokens",
                    (F.col("total_tokens") - F.col("_beyond") + F.col("longer") * F.col("length"))
                    .alias("truncated_tokens")))
