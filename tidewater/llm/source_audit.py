"""How far the sources of a language differ in the terms that they use.

Each task counts terms per language and source: one ``bytes.translate`` lowers
A-Z and blanks separators, ``bytes.split`` cuts, and a ``Counter`` per document
gives its frequencies. Spark adds up these sparse counts. Only terms in enough
documents of a language are compared, as smoothed shares in whole billionths, so
results are exact and alike on every cluster.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import stored

SMOOTHING = 5
BILLION = 1_000_000_000
_HELD_TERMS = 500_000  # distinct terms that a task holds before it passes their counts on
_BLOCK_CELLS = 2_000_000  # terms times sources that one task compares at once
_LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def told() -> Iterator[pa.RecordBatch]:
        for group, terms in uses.items():
            names = pa.array(list(terms), pa.binary()).cast(pa.string())
            lang, source = (pa.array([part] * len(terms), pa.string()) for part in group)
            found = documents[group]
            yield pa.RecordBatch.from_arrays(
                [lang, source, names, pa.array(list(terms.values()), pa.int64()),
                 pa.array([found[term] for term in terms], pa.int64())], ["lang", "source", "term", "count", "documents"])
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = Counter(text.encode().translate(_LOWERED).split())
            uses[lang, source].update(terms)
            documents[lang, source].update(terms.keys())
        if sum(map(len, uses.values())) > _HELD_TERMS:
            yield from told()
    yield from told()


def _share(count: str) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one; decimals keep it exact."""
    return F.expr(f"1 + coalesce(cast({BILLION} AS decimal(10, 0)) * ({count} + {SMOOTHING}) "
                  f"div nullif(total + {SMOOTHING} * terms, 0), 0)")


def _distances(rows: pa.Table) -> pa.Table:
    """What one block of terms adds to the distance of each pair of sources.

    Rows without a term give every source's share of terms that it lacks.
    """
    lang, share = rows.column("lang")[0].as_py(), rows.column("share").to_numpy()
    names, source = np.unique(rows.column("source").to_numpy(), return_inverse=True)
    term = rows.column("term").combine_chunks().dictionary_encode()
    met = term.is_valid().to_numpy(zero_copy_only=False)
    shares = np.zeros((len(term.dictionary), len(names)), np.int64)
    lacking = np.zeros(len(names), np.int64)
    lacking[source[~met]] = share[~met]
    shares[:] = lacking
    shares[term.indices.drop_null().to_numpy(), source[met]] = share[met]
    values = np.array([np.abs(shares - shares[:, i:i + 1]).sum(axis=0) for i in range(len(names))])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": pa.array(names[one], pa.string()),
                     "item": pa.array(names[other], pa.string()), "value": pa.array(values[one, other], pa.int64())})


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs within its language.

    Part ``pair`` has the summed difference of term shares to every other source of
    the language. Part ``term`` has the ``top_terms`` terms that the source uses more
    than the language as a whole, by the difference. ``value`` is in billionths;
    ``rank`` counts from 1 by falling value, ties by ``item``.

    Null texts, languages and sources count as empty ones. A source without terms is
    compared too, as is one in a language where no term is frequent enough (all
    distances 0). Repeated documents count each time, and texts are read whole,
    however long. Other columns are ignored. No documents give no rows.
    """
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = stored(plain.mapInArrow(_counted, "lang string, source string, term string, count long, documents long")
                    .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")),
                    "term-counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("in_lang"))
            .where(F.col("documents") >= least_documents).drop("documents"))
    used = stored(counts.drop("documents").join(kept, ["lang", "term"]), "frequent-terms")
    languages = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    groups = plain.select("lang", "source").distinct()
    sizes = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(groups.join(totals, ["lang", "source"], "left").join(sizes, "lang").join(languages, "lang", "left")
                    .fillna(0, ["total", "terms", "lang_total"])
                    .withColumn("blocks", F.expr(f"1 + terms * sources div {_BLOCK_CELLS}")), "sources")
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share("count"))

    columns = ["lang", "source", "term", "share", "block"]
    lacking = (groups.withColumn("share", _share("0")).withColumn("term", F.lit(None).cast("string"))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    blocks = shares.withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).select(columns).union(lacking.select(columns))
    pairs = (blocks.groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    whole = shares.drop("total").withColumnRenamed("lang_total", "total").withColumn("value", F.col("share") - _share("in_lang"))
    typical = (whole.where("value > 0").select("lang", "source", F.col("term").alias("item"), "value")
               .withColumn("rank", place).where(F.col("rank") <= top_terms))
    return (pairs.withColumn("rank", place).withColumn("part", F.lit("pair"))
            .unionByName(typical.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
