"""Finding licences by the digest of their canonical text.

Two texts have the same canonical form if they differ only in case,
punctuation, copyright lines, white space and the spellings listed below.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that count as equal: the second is written for the first.
EQUAL_SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"), ("copyright holder", "copyright owner"), ("per cent", "percent"),
    ("favour", "favor"), ("honour", "honor"), ("organisation", "organization"), ("acknowledgement", "acknowledgment"),
    ("fulfil ", "fulfill "), ("whilst", "while"), ("wilful", "willful"), ("http ", "https "),
]
# Every known text must hold one of these, in any spelling; other documents need no closer look.
LICENCE_WORDS = r"(?i)licen[cs]|permission|redistribut"


def canonical_lines(text: Column) -> Column:
    """``text`` in canonical words, its lines kept apart and copyright lines left empty."""
    kept = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*(copyright|\(c\)|©)[^\n]*(\d{4}|©|\(c\))[^\n]*$", "")
    worded = F.regexp_replace(F.regexp_replace(kept, r"[^\p{L}\p{N}\n]+", " "), r"(?m)^ +| +$", "")
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), EQUAL_SPELLINGS, worded)


def _digest(lines: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(lines, r"\s+", " ")), 256)


def licence_digests(known: DataFrame) -> DataFrame:
    """``licence, digest`` of the known texts (columns ``licence`` and ``text``), each digest once."""
    return (known.select("licence", _digest(canonical_lines(F.col("text"))).alias("digest"))
            .groupBy("digest").agg(F.min("licence").alias("licence")))


def find_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, licence, part, place``: the licences of every document that states any.

    Looked up are the whole document, each of its paragraphs (parted by blank
    lines) and each line, always as entire texts; ``place`` counts from 0. Null,
    empty and licence-free documents give no rows. A licence stated in several
    places gives a row for each, and a text that is one line is found as
    ``document`` only. Repeated documents give repeated rows.
    """
    lines = F.col("_lines")
    parts = F.concat(
        F.array(F.struct(F.lit("document").alias("part"), F.lit(0).alias("place"), lines.alias("words"))),
        F.when(F.contains(lines, F.lit("\n\n")), F.transform(F.split(lines, r"\n{2,}"), lambda words, i: F.struct(
            F.lit("paragraph").alias("part"), i.alias("place"), words.alias("words")))).otherwise(F.array()),
        F.when(F.contains(lines, F.lit("\n")), F.transform(F.split(lines, "\n"), lambda words, i: F.struct(
            F.lit("line").alias("part"), i.alias("place"), words.alias("words")))).otherwise(F.array()))
    return (docs.where(F.col(text).rlike(LICENCE_WORDS)).select(key, canonical_lines(F.col(text)).alias("_lines"))
            .select(key, F.explode(parts).alias("_part")).select(key, "_part.*").where(F.trim("words") != "")
            .withColumn("digest", _digest(F.col("words")))
            .join(licence_digests(known), "digest").select(key, "licence", "part", "place"))
