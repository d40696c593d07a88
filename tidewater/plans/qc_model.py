"""A model that pre-screens temperature observations before a reviewer sees them.

It learns from reviewed observations which ones are flagged bad: spikes, short offsets
and stuck sensors show in how a temperature differs from those of the same platform and
depth in the hours around it. The model then gives each observation without a flag its
probability of being bad. A fifth of the reviewed platform-days is held out to measure it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidewater import tables
from tidewater.functions.time import epoch_micros
from tidewater.session import stored

FEATURES = ["latitude", "longitude", "hour_of_day", "depth", "temperature", "missing", "from_previous", "from_next",
            "from_median", "spread", "equal_share", "neighbours"]
GOOD_FLAG, BAD_FLAGS = 1.0, [2.0, 3.0, 4.0]
HOLDOUT_BUCKETS = 5
AROUND = 3 * 3600  # seconds before and after an observation that count as its neighbourhood
TILE = 24 * 3600  # seconds of one series that a task handles at a time


def _in_tiles(observations: DataFrame) -> DataFrame:
    """Split long series into days; each also gets the neighbours that its first and last observations need."""
    own = F.floor(F.col("second") / TILE)
    tiles = F.array_distinct(F.array(own, F.floor((F.col("second") - AROUND) / TILE), F.floor((F.col("second") + AROUND) / TILE)))
    return observations.withColumn("own_tile", own).withColumn("tile", F.explode(tiles))


AROUND_SCHEMA = StructType([
    *[StructField(c, DoubleType()) for c in ("previous", "next", "lower", "median", "upper")],
    *[StructField(c, LongType()) for c in ("equal", "n")]])


def look_around(seconds: list[int], temperatures: list[float | None]) -> Iterator[tuple]:
    """For each observation of one series, in order of time, what ``AROUND_SCHEMA`` says of the temperatures near it.

    The temperatures within reach are kept sorted while time moves on, so a busy series costs little more per observation.
    """
    near: list[float] = []
    entering = leaving = passed = coming = 0
    previous = None
    for second, own in zip(seconds, temperatures):
        while entering < len(seconds) and seconds[entering] <= second + AROUND:
            if temperatures[entering] is not None:
                insort(near, temperatures[entering])
            entering += 1
        while seconds[leaving] < second - AROUND:
            if temperatures[leaving] is not None:
                del near[bisect_left(near, temperatures[leaving])]
            leaving += 1
        while seconds[passed] < second:
            if temperatures[passed] is not None:
                previous = passed
            passed += 1
        while coming < len(seconds) and (seconds[coming] <= second or temperatures[coming] is None):
            coming += 1
        n = len(near)
        yield (temperatures[previous] if previous is not None and seconds[previous] >= second - AROUND else None,
               temperatures[coming] if coming < len(seconds) and seconds[coming] <= second + AROUND else None,
               *([near[n // 4], near[n // 2], near[n * 3 // 4]] if n else [None] * 3),
               0 if own is None else bisect_right(near, own) - bisect_left(near, own), n)


def _whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by ``series``, cut anew so that no series is parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch["series"][-1]
        start = pc.index(batch["series"], last).as_py()
        if held and (start or held[-1]["series"][-1] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _add_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_series(batches):
        series, seconds, temperatures = (table[c].to_pylist() for c in ("series", "second", "t"))
        starts = [i for i, name in enumerate(series) if i == 0 or name != series[i - 1]]
        found = [row for a, b in zip(starts, [*starts[1:], len(series)]) for row in look_around(seconds[a:b], temperatures[a:b])]
        for field, values in zip(AROUND_SCHEMA, zip(*found)):
            kind = pa.int64() if field.dataType.typeName() == "long" else pa.float64()
            table = table.append_column(field.name, pa.array(values, kind))
        yield from table.filter(pc.equal(table["tile"], table["own_tile"])).to_batches()


def observation_features(observations: DataFrame) -> DataFrame:
    """One row per observation: what its temperature looks like among its neighbours, and its flag as ``label``.

    ``label`` is 1 for a bad flag, 0 for a good one, NULL without a review. Missing temperatures
    and neighbours count as no difference; observations without a time have no neighbours.
    """
    usable = F.when(~F.isnan("TEMP"), F.col("TEMP"))
    rows = observations.select(
        "obs_id", F.col("TRAJECTORY").alias("platform"), "TIME", "DEPH", "LATITUDE", "LONGITUDE", "TEMP_QC",
        usable.alias("t"), F.coalesce(F.floor(epoch_micros("TIME") / 1_000_000), F.lit(0)).alias("second"),
        F.when(F.col("TIME").isNull(), F.col("obs_id")).alias("alone"))
    tiles = _in_tiles(rows).withColumn("series", F.to_json(F.struct("platform", "DEPH", "tile", "alone")))
    seen = (tiles.repartition("series").sortWithinPartitions("series", "second", "obs_id")
            .mapInArrow(_add_neighbours, StructType([*tiles.schema.fields, *AROUND_SCHEMA.fields])))

    def number(c):
        return F.coalesce(F.when(~F.isnan(c), c), F.lit(0.0))

    t = F.col("t")
    return seen.select(
        "obs_id", "platform", "TIME", "DEPH", "TEMP_QC",
        number(F.col("LATITUDE")).alias("latitude"), number(F.col("LONGITUDE")).alias("longitude"),
        F.coalesce(F.hour("TIME"), F.lit(0)).cast("double").alias("hour_of_day"), number(F.col("DEPH")).alias("depth"),
        number(t).alias("temperature"), t.isNull().cast("double").alias("missing"),
        number(F.abs(t - F.col("previous"))).alias("from_previous"), number(F.abs(t - F.col("next"))).alias("from_next"),
        number(F.abs(t - F.col("median"))).alias("from_median"), number(F.col("upper") - F.col("lower")).alias("spread"),
        F.when(F.col("n") > 0, F.col("equal") / F.col("n")).otherwise(0.0).alias("equal_share"),
        F.col("n").cast("double").alias("neighbours"),
        F.when(F.col("TEMP_QC") == GOOD_FLAG, 0.0).when(F.col("TEMP_QC").isin(BAD_FLAGS), 1.0).alias("label"),
        (F.pmod(F.xxhash64("platform", F.to_date("TIME")), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"))


def fit(labelled: DataFrame):
    """A forest of decision trees over the features; Spark grows it level by level from histograms."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=8, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labelled)


def prescreen(observations: DataFrame) -> DataFrame:
    """The probability of a bad flag for every unreviewed and every held-out observation.

    ``split`` tells the two apart; ``held_out_auc`` is the area under the ROC curve on the
    held-out ones. Both are NULL where the reviews hold only good or only bad flags.
    """
    features = stored(observation_features(observations), "qc-features")
    labelled = features.where("label IS NOT NULL")
    asked = features.where("label IS NULL OR held_out")
    auc, probability = F.lit(None).cast("double"), F.lit(None).cast("double")
    if labelled.where("NOT held_out").select("label").distinct().count() == 2:
        asked = fit(labelled.where("NOT held_out")).transform(asked)
        probability = vector_to_array("probability")[1]
        held_out = asked.where("label IS NOT NULL")
        if held_out.select("label").distinct().count() == 2:
            auc = F.lit(BinaryClassificationEvaluator(labelCol="label").evaluate(held_out))
    return asked.select("obs_id", "platform", "TIME", "DEPH", "TEMP_QC",
                        F.when(F.col("label").isNull(), "unreviewed").otherwise("held_out").alias("split"),
                        probability.alias("p_bad"), auc.alias("held_out_auc"))


def ocean_qc_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Pre-screen the stored observations that no reviewer has flagged."""
    return prescreen(tables.read_table(spark, root, tables.OCEAN_REVIEWED))
