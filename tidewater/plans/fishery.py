"""Fishery indicators: four country-year tables joined into one panel, and
the reports built on them.

Each indicator table has ``Entity`` (country, district or aggregate),
``Code`` (NULL for aggregates), ``Year`` and one measure, all as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.functions import lenient_double, strict_int
from tidewater.operators.ordering import with_global_position
from tidewater.operators.reshape import key_join, union_by_name
from tidewater.plans.sql_rules import lenient, strict_int as strict_int_sql
from tidewater.session import stored

KEYS = ["Entity", "Code", "Year"]
FARMED = "Aquaculture_Fish_Production_MT"
CAPTURE = "Capture_Fish_Production_MT"
SUPPLY = "Fish_Seafood_Consumption_KG_Per_Capita"
PRODUCTION = "Fish_Seafood_Production_Tonnes"

# Source table, source measure column and readable measure name, in panel order.
INDICATORS = [
    (tables.FARMED_FISH, "er_fsh_aqua_mt", FARMED),
    (tables.CAPTURE_FISH, "er_fsh_capt_mt", CAPTURE),
    (tables.SEAFOOD_SUPPLY, "fish_and_seafood__food_supply__kilograms_per_capita", SUPPLY),
    (tables.SEAFOOD_OUTPUT, "fish_and_seafood__00002960__production__005511__tonnes", PRODUCTION),
]
MEASURES = [name for _, _, name in INDICATORS]


def read_indicators(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four indicator tables with their measure renamed, keyed by table name."""
    out = {}
    for table, source, name in INDICATORS:
        out[table] = tables.read_table(spark, root, table).select(*KEYS, F.col(source).alias(name))
    return out


# ---------------------------------------------------------------- panel

def panel(frames: list[DataFrame]) -> DataFrame:
    """Inner join on exact key text, complete combinations only, then typed.

    The join is inner from the start: a full outer join followed by dropping
    incomplete rows keeps exactly the keys present in all four tables, and
    the inner form lets Spark push ``IS NOT NULL`` below the joins.
    """
    joined = key_join(frames, KEYS, "inner")
    complete = joined.dropna(how="any", subset=KEYS + MEASURES)
    return complete.select("Entity", "Code", strict_int("Year").alias("Year"), *[lenient_double(m).alias(m) for m in MEASURES],
                           F.col("Year").alias("_year_text"))


def outer_join(frames: list[DataFrame]) -> DataFrame:
    """Full outer join keeping every row of every table; measures stay text."""
    return key_join(frames, KEYS, "full").select(*KEYS, *MEASURES)


def sorted_panel(typed_panel: DataFrame) -> DataFrame:
    """Panel in global (Entity, Year text) order with an explicit position."""
    positioned = with_global_position(typed_panel, [F.col("Entity"), F.col("_year_text")])
    return positioned.select("position", "Entity", "Code", "Year", *MEASURES)


def coverage(frames: dict[str, DataFrame]) -> DataFrame:
    """Which tables hold each key (NULL Code equal to NULL Code)."""
    flags = ["in_farmed", "in_capture", "in_supply", "in_output"]
    tagged = union_by_name([df.select(*KEYS, F.lit(i).alias("_t")) for i, df in enumerate(frames.values())])
    agg = tagged.groupBy(*KEYS).agg(*[F.max(F.col("_t") == i).alias(f) for i, f in enumerate(flags)])
    count = sum(F.col(f).cast("int") for f in flags)
    return agg.select(*KEYS, *flags, count.cast("int").alias("tables"))


def _long(frames: dict[str, DataFrame]) -> DataFrame:
    return union_by_name([
        df.select(F.lit(table).alias("table_name"), *KEYS, F.col(name).alias("raw_value"))
        for (table, _, name), df in zip(INDICATORS, frames.values())])


def key_conflicts(frames: dict[str, DataFrame]) -> DataFrame:
    """Keys repeated within a table, telling exact repeats from conflicting values."""
    groups = _long(frames).groupBy("table_name", *KEYS).agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count_distinct("raw_value") + F.max(F.col("raw_value").isNull().cast("int"))).alias("distinct_values"))
    return (groups.where(F.col("row_count") > 1)
            .withColumn("conflict", F.col("distinct_values") > 1))


def long_union(frames: dict[str, DataFrame]) -> DataFrame:
    """All four tables stacked as (indicator, Entity, Code, Year, raw_value, value)."""
    stacked = union_by_name([
        df.select(F.lit(name).alias("indicator"), *KEYS, F.col(name).alias("raw_value"))
        for (_, _, name), df in zip(INDICATORS, frames.values())])
    return stacked.withColumn("value", lenient_double("raw_value"))


def year_gaps(frames: dict[str, DataFrame]) -> DataFrame:
    """Years missing strictly inside each entity's reported span, per table."""
    years = (_long(frames).select("table_name", "Entity", "Code", strict_int("Year").alias("year"))
             .where(F.col("year").isNotNull()).distinct())
    w = Window.partitionBy("table_name", "Entity", "Code").orderBy("year")
    nxt = years.withColumn("_next", F.lead("year").over(w)).where(F.col("_next") > F.col("year") + 1)
    return nxt.select("table_name", "Entity", "Code",
                      F.explode(F.sequence(F.col("year") + 1, F.col("_next") - 1)).alias("missing_year"))


def year_totals(frames: dict[str, DataFrame]) -> DataFrame:
    """Yearly sums per indicator over coded entities; NaN and non-numbers skipped."""
    rows = (_long(frames).where(F.col("Code").isNotNull())
            .select("table_name", "Entity", "Code", strict_int("Year").alias("year"),
                    lenient_double("raw_value").alias("v"))
            .where(F.col("year").isNotNull()))
    value = F.when(~F.isnan("v"), F.col("v"))
    rows = rows.withColumn("v", value)
    outs = ["farmed_tonnes", "capture_tonnes", "supply_kg_per_capita_sum", "production_tonnes"]
    aggs = [F.sum(F.when(F.col("table_name") == table, F.col("v"))).alias(out)
            for (table, _, _), out in zip(INDICATORS, outs)]
    aggs.append(F.count_distinct(F.when(F.col("v").isNotNull(), F.struct("Entity", "Code"))).alias("entities"))
    return rows.groupBy("year").agg(*aggs)


def _yearly_means(df: DataFrame, measure: str) -> DataFrame:
    v = lenient_double(measure)
    return (df.select("Entity", "Code", strict_int("Year").alias("year"), v.alias("v"))
            .where(F.col("year").isNotNull() & F.col("v").isNotNull() & ~F.isnan("v")))


def growth_cagr(output: DataFrame) -> DataFrame:
    """Compound annual growth of production between first and last positive years."""
    rows = _yearly_means(output, PRODUCTION).where(F.col("v") > 0)
    yearly = rows.groupBy("Entity", "Code", "year").agg(F.avg("v").alias("v"))
    ends = yearly.groupBy("Entity", "Code").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("v", "year").alias("first_value"), F.max_by("v", "year").alias("last_value"),
        F.count(F.lit(1)).alias("_n"))
    cagr = F.pow(F.col("last_value") / F.col("first_value"), 1.0 / (F.col("last_year") - F.col("first_year"))) - 1
    return ends.where(F.col("_n") >= 2).select("Entity", "Code", "first_year", "last_year", "first_value",
                                               "last_value", cagr.alias("cagr"))


def interpolated_supply(supply: DataFrame) -> DataFrame:
    """Per-person supply for every year of an entity's span; gaps filled on a straight line."""
    rows = _yearly_means(supply, SUPPLY).where(F.col("Code").isNotNull())
    known = rows.groupBy("Entity", "Code", "year").agg(F.avg("v").alias("v"))
    spans = known.groupBy("Entity", "Code").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    grid = spans.select("Entity", "Code", F.explode(F.sequence("lo", "hi")).alias("year"))
    full = grid.join(known, ["Entity", "Code", "year"], "left").withColumn(
        "_ky", F.when(F.col("v").isNotNull(), F.col("year")))
    w = Window.partitionBy("Entity", "Code").orderBy("year")
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    full = (full.withColumn("_y0", F.last("_ky", ignorenulls=True).over(before))
            .withColumn("_v0", F.last("v", ignorenulls=True).over(before))
            .withColumn("_y1", F.first("_ky", ignorenulls=True).over(after))
            .withColumn("_v1", F.first("v", ignorenulls=True).over(after)))
    line = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (F.col("year") - F.col("_y0")) / (F.col("_y1") - F.col("_y0"))
    return full.select("Entity", "Code", F.col("year").alias("Year"),
                       F.when(F.col("v").isNotNull(), F.col("v")).otherwise(line).alias("kg_per_capita"),
                       F.col("v").isNull().alias("filled"))


def aquaculture_share(typed_panel: DataFrame) -> DataFrame:
    a, c = F.col(FARMED), F.col(CAPTURE)
    valid = a.isNotNull() & c.isNotNull() & ~F.isnan(a) & ~F.isnan(c) & ((a + c) != 0)
    return typed_panel.select("Entity", "Code", "Year", F.when(valid, a / (a + c)).alias("farmed_share"))


def consumption_rank(typed_panel: DataFrame) -> DataFrame:
    """Entities ranked by consumption within their year; equal values share a rank and leave no gap.

    The distinct values of all years are numbered in one distributed sort, so no task holds a whole year.
    """
    rows = stored(typed_panel.where(F.col("Year").isNotNull() & F.col(SUPPLY).isNotNull() & ~F.isnan(SUPPLY))
                  .select("Year", "Entity", "Code", F.col(SUPPLY).alias("consumption_kg")), "consumption")
    values = with_global_position(rows.select("Year", "consumption_kg").distinct(),
                                  [F.col("Year"), F.col("consumption_kg").desc()])
    first = values.groupBy("Year").agg(F.min("position").alias("_first"))
    ranks = values.join(first, "Year").select(
        "Year", "consumption_kg", (F.col("position") - F.col("_first") + 1).cast("int").alias("rank"))
    return rows.join(ranks, ["Year", "consumption_kg"]).select("Year", "Entity", "Code", "consumption_kg", "rank")


# ---------------------------------------------------------------- jobs over stored tables

def _panel(spark: SparkSession, root: str) -> DataFrame:
    return panel(list(read_indicators(spark, root).values()))


def fishery_panel(spark: SparkSession, root: str) -> DataFrame:
    typed = _panel(spark, root)
    return typed.orderBy("Entity", "_year_text").drop("_year_text")


def fishery_sort_panel(spark: SparkSession, root: str) -> DataFrame:
    return sorted_panel(_panel(spark, root))


def indicator_join_outer(spark: SparkSession, root: str) -> DataFrame:
    return outer_join(list(read_indicators(spark, root).values()))


def fishery_panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage(read_indicators(spark, root))


def fishery_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return key_conflicts(read_indicators(spark, root))


def indicator_long_union(spark: SparkSession, root: str) -> DataFrame:
    return long_union(read_indicators(spark, root))


def fishery_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    return year_gaps(read_indicators(spark, root))


def fishery_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return year_totals(read_indicators(spark, root))


def fishery_growth_cagr(spark: SparkSession, root: str) -> DataFrame:
    return growth_cagr(read_indicators(spark, root)[tables.SEAFOOD_OUTPUT])


def fishery_interpolated_supply(spark: SparkSession, root: str) -> DataFrame:
    return interpolated_supply(read_indicators(spark, root)[tables.SEAFOOD_SUPPLY])


def fishery_aquaculture_share(spark: SparkSession, root: str) -> DataFrame:
    return aquaculture_share(_panel(spark, root).drop("_year_text"))


def fishery_consumption_rank(spark: SparkSession, root: str) -> DataFrame:
    return consumption_rank(_panel(spark, root).drop("_year_text"))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

_RENAMED = {table: f"SELECT Entity, Code, Year, {source} AS {name} FROM {table}" for table, source, name in INDICATORS}

PANEL_SQL = f"""
SELECT a.Entity, a.Code, {strict_int_sql('a.Year')} AS Year,
       {lenient(FARMED)} AS {FARMED}, {lenient(CAPTURE)} AS {CAPTURE},
       {lenient(SUPPLY)} AS {SUPPLY}, {lenient(PRODUCTION)} AS {PRODUCTION}
FROM ({_RENAMED[tables.FARMED_FISH]}) a
JOIN ({_RENAMED[tables.CAPTURE_FISH]}) b ON a.Entity = b.Entity AND a.Code = b.Code AND a.Year = b.Year
JOIN ({_RENAMED[tables.SEAFOOD_SUPPLY]}) c ON a.Entity = c.Entity AND a.Code = c.Code AND a.Year = c.Year
JOIN ({_RENAMED[tables.SEAFOOD_OUTPUT]}) d ON a.Entity = d.Entity AND a.Code = d.Code AND a.Year = d.Year
WHERE {FARMED} IS NOT NULL AND {CAPTURE} IS NOT NULL AND {SUPPLY} IS NOT NULL AND {PRODUCTION} IS NOT NULL
"""

OUTER_JOIN_SQL = f"""
WITH ab AS (
  SELECT coalesce(a.Entity, b.Entity) AS Entity, coalesce(a.Code, b.Code) AS Code, coalesce(a.Year, b.Year) AS Year,
         {FARMED}, {CAPTURE}
  FROM ({_RENAMED[tables.FARMED_FISH]}) a FULL JOIN ({_RENAMED[tables.CAPTURE_FISH]}) b
    ON a.Entity = b.Entity AND a.Code = b.Code AND a.Year = b.Year),
abc AS (
  SELECT coalesce(ab.Entity, c.Entity) AS Entity, coalesce(ab.Code, c.Code) AS Code, coalesce(ab.Year, c.Year) AS Year,
         {FARMED}, {CAPTURE}, {SUPPLY}
  FROM ab FULL JOIN ({_RENAMED[tables.SEAFOOD_SUPPLY]}) c
    ON ab.Entity = c.Entity AND ab.Code = c.Code AND ab.Year = c.Year)
SELECT coalesce(abc.Entity, d.Entity) AS Entity, coalesce(abc.Code, d.Code) AS Code,
       coalesce(abc.Year, d.Year) AS Year, {FARMED}, {CAPTURE}, {SUPPLY}, {PRODUCTION}
FROM abc FULL JOIN ({_RENAMED[tables.SEAFOOD_OUTPUT]}) d
  ON abc.Entity = d.Entity AND abc.Code = d.Code AND abc.Year = d.Year
"""

_YEARLY = " UNION ALL ".join(
    f"SELECT '{name}' AS m, Entity, Code, {strict_int_sql('Year')} AS year, {lenient(source)} AS v FROM {table}"
    for table, source, name in INDICATORS)

YEAR_TOTALS_SQL = f"""
WITH v AS (SELECT * FROM ({_YEARLY}) WHERE Code IS NOT NULL AND year IS NOT NULL),
years AS (SELECT DISTINCT year FROM v),
num AS (SELECT * FROM v WHERE v IS NOT NULL AND NOT isnan(v))
SELECT years.year,
       (SELECT sum(v) FROM num WHERE num.year = years.year AND m = '{FARMED}') AS farmed_tonnes,
       (SELECT sum(v) FROM num WHERE num.year = years.year AND m = '{CAPTURE}') AS capture_tonnes,
       (SELECT sum(v) FROM num WHERE num.year = years.year AND m = '{SUPPLY}') AS supply_kg_per_capita_sum,
       (SELECT sum(v) FROM num WHERE num.year = years.year AND m = '{PRODUCTION}') AS production_tonnes,
       (SELECT count(DISTINCT (Entity, Code)) FROM num WHERE num.year = years.year) AS entities
FROM years
"""

CONSUMPTION_RANK_SQL = f"""
SELECT Year, Entity, Code, {SUPPLY} AS consumption_kg,
       CAST(dense_rank() OVER (PARTITION BY Year ORDER BY {SUPPLY} DESC) AS INTEGER) AS rank
FROM ({PANEL_SQL}) WHERE Year IS NOT NULL AND {SUPPLY} IS NOT NULL AND NOT isnan({SUPPLY})
"""
