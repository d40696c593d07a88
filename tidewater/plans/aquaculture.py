"""Aquaculture production: wide yearly downloads to a long series table, and
the reports built on it.

A download has one row per production series (country, species, area,
environment, unit) and file, with a value column ``yYYYY`` and a status flag
column ``yYYYY_flag`` for every year. The long table keeps one row per
series and year whose value is a number and whose flag and unit are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.functions import is_number, lenient_double, lenient_float, strict_int, ustrip
from tidewater.operators.reshape import unpivot_years, year_columns
from tidewater.operators.upsert import file_age, newest_wins
from tidewater.plans.sql_rules import DOWNLOAD_YEARS, LONG_ROWS, lenient, year_cells
from tidewater.session import scratch_folder
from tidewater.sinks.csv import csv_write_by_key, read_by_key
from tidewater.sinks.versions import merge_version

COUNTRY = "country_name_en"
SPECIES = "species_name_en"
AREA = "area_name_en"
ENVIRONMENT = "environment_name_en"
UNIT = "unit_name"
SOURCE = "source_file"
SERIES = [COUNTRY, SPECIES, AREA, ENVIRONMENT, UNIT]

# Unit text of live-weight tonnage, the unit every tonnage report uses.
TONNES = "Tonnes - live weight"
# Environment texts of the three water environments.
FRESHWATER, BRACKISH, MARINE = "Freshwater", "Brackishwater", "Marine"

SERIES_OUT = {COUNTRY: "country", SPECIES: "species", AREA: "area", ENVIRONMENT: "environment", UNIT: "unit"}


# ---------------------------------------------------------------- building blocks

def raw_cells(wide: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Every row and year column as ``(ids, year, value, flag)`` text, NULLs kept."""
    return unpivot_years(wide, id_cols if id_cols is not None else SERIES + [SOURCE])


def kept_values(wide: DataFrame, id_cols: list[str] | None = None, value_type: str = "double") -> DataFrame:
    """Year cells that become long rows: the value is a number, flag and unit are known.

    ``value_type="float"`` rounds values to 32-bit floats first, as stored
    tonnage used to be; values beyond the float range become infinity.
    """
    ids = id_cols if id_cols is not None else SERIES + [SOURCE]
    cells = raw_cells(wide, ids)
    parse = lenient_float if value_type == "float" else lenient_double
    typed = cells.withColumn("value", parse(F.col("value")))
    return typed.where(F.col(COUNTRY).isNotNull() & F.col(UNIT).isNotNull() & F.col("flag").isNotNull()
                       & F.col("value").isNotNull() & ~F.isnan("value"))


def to_long(wide: DataFrame, value_type: str = "double") -> DataFrame:
    """The long table: ``country, unit, year, value, flag``; repeats kept, nothing merged."""
    kept = kept_values(wide, [COUNTRY, UNIT], value_type)
    return kept.select(F.col(COUNTRY).alias("country"), F.col(UNIT).alias("unit"),
                       "year", "value", "flag")


def tonnage_totals(wide: DataFrame) -> DataFrame:
    """Live-weight tonnes per country text and year, with value and estimate counts."""
    kept = kept_values(wide, [COUNTRY, UNIT]).where(F.col(UNIT) == TONNES)
    return (kept.groupBy(F.col(COUNTRY).alias("country"), "year")
            .agg(F.sum("value").alias("total_tonnes"),
                 F.count(F.lit(1)).alias("value_rows"),
                 F.count(F.when(F.col("flag") == "E", 1)).alias("estimated")))


# ---------------------------------------------------------------- reports (DataFrame in, DataFrame out)

def unpivoted(wide: DataFrame) -> DataFrame:
    cells = raw_cells(wide)
    return cells.select(*[F.col(k).alias(v) for k, v in SERIES_OUT.items()], SOURCE, "year", "value", "flag")


def validation(wide: DataFrame) -> DataFrame:
    """Per download file: rows and the cells the long reshaping would reject.

    One scan and one aggregation: each wide row yields exactly one cell per
    year column, so row-level counts are taken on the cells of the first
    year column.
    """
    first_year = year_columns(wide)[0][0]
    cells = raw_cells(wide, [SOURCE, UNIT])
    number = is_number(F.col("value"))
    one_per_row = F.col("year") == first_year
    return (cells.groupBy(SOURCE).agg(
        F.count(F.when(one_per_row, 1)).alias("row_count"),
        F.count(F.when(F.col("value").isNotNull() & ~number, 1)).alias("bad_values"),
        F.count(F.when(number & F.col("flag").isNull(), 1)).alias("unflagged_values"),
        F.count(F.when(F.col("flag").isNotNull() & F.col("value").isNull(), 1)).alias("orphan_flags"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("year"))).cast("int").alias("years_present"),
        F.count(F.when(one_per_row & F.col(UNIT).isNull(), 1)).alias("null_units")))


def duplicate_rows(wide: DataFrame) -> DataFrame:
    """Wide rows repeated exactly (every column, NULL equal to NULL)."""
    counted = wide.groupBy(*wide.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(
        SOURCE, *[F.col(k).alias(v) for k, v in SERIES_OUT.items()], "copies")


def top_producers(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest countries of each year; ties by country text."""
    w = Window.partitionBy("year").orderBy(F.col("total_tonnes").desc(), F.col("country").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", F.col("rank").cast("int"), "country", "total_tonnes")


def flag_share(wide: DataFrame) -> DataFrame:
    """Share of each exact flag text among a year's long rows."""
    counts = to_long(wide).groupBy("year", "flag").agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy("year")
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(w))


def yoy_growth(totals: DataFrame) -> DataFrame:
    """Growth against the previous calendar year; a missing year breaks the chain."""
    prev = totals.select("country", (F.col("year") + 1).alias("year"), F.col("total_tonnes").alias("previous_tonnes"))
    joined = totals.select("country", "year", "total_tonnes").join(prev, ["country", "year"])
    growth = F.when(F.col("previous_tonnes") != 0, F.col("total_tonnes") / F.col("previous_tonnes") - 1)
    return joined.withColumn("growth", growth)


def series_coverage(wide: DataFrame) -> DataFrame:
    """First and last year with a value per series, years covered and gaps."""
    kept = kept_values(wide)
    agg = kept.groupBy(*SERIES).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").cast("int").alias("years_with_value"),
        F.count_distinct(SOURCE).cast("int").alias("files"))
    return agg.select(*[F.col(k).alias(v) for k, v in SERIES_OUT.items()], "first_year", "last_year",
                      "years_with_value",
                      (F.col("last_year") - F.col("first_year") + 1 - F.col("years_with_value")).cast("int").alias("gap_years"),
                      "files")


def environment_mix(wide: DataFrame) -> DataFrame:
    """Live-weight tonnes per country and year split by water environment."""
    kept = kept_values(wide, [COUNTRY, ENVIRONMENT, UNIT]).where(F.col(UNIT) == TONNES)
    env = F.col(ENVIRONMENT)

    def part(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("value"))), F.lit(0.0))

    agg = kept.groupBy(F.col(COUNTRY).alias("country"), "year").agg(
        part(env == FRESHWATER).alias("freshwater_tonnes"),
        part(env == BRACKISH).alias("brackish_tonnes"),
        part(env == MARINE).alias("marine_tonnes"),
        part(~env.isin(FRESHWATER, BRACKISH, MARINE)).alias("other_tonnes"))
    whole = F.col("freshwater_tonnes") + F.col("brackish_tonnes") + F.col("marine_tonnes") + F.col("other_tonnes")
    return agg.withColumn("marine_share", F.when(whole != 0, F.col("marine_tonnes") / whole))


def country_match(wide: DataFrame, countries: DataFrame) -> DataFrame:
    """Match download country names to the lookup, exactly or after normalising.

    The lookup is a fixed list of countries (a few hundred rows), so it is
    broadcast; the download side is reduced to its distinct names first.
    """
    names = wide.groupBy(F.col(COUNTRY).alias("country")).agg(F.count(F.lit(1)).alias("row_count"))
    exact = F.broadcast(countries.select(F.col("name_en").alias("country"),
                                         F.col("country_code").alias("exact_code"),
                                         F.col("iso3").alias("exact_iso3")))
    norm_key = F.lower(ustrip(F.col("name_en")))
    normalized = F.broadcast(
        countries.groupBy(norm_key.alias("_norm"))
        .agg(F.min_by(F.struct("country_code", "iso3"), F.col("country_code")).alias("_n")))
    joined = (names.join(exact, "country", "left")
              .join(normalized, F.lower(ustrip(F.col("country"))) == F.col("_norm"), "left"))
    kind = (F.when(F.col("exact_code").isNotNull(), F.lit("exact"))
            .when(F.col("_norm").isNotNull(), F.lit("normalized")).otherwise(F.lit("none")))
    return joined.select(
        "country", kind.alias("match_kind"),
        F.when(F.col("exact_code").isNotNull(), F.col("exact_code")).otherwise(F.col("_n.country_code")).alias("country_code"),
        F.when(F.col("exact_code").isNotNull(), F.col("exact_iso3")).otherwise(F.col("_n.iso3")).alias("iso3"),
        "row_count")


def trend_forecast(totals: DataFrame, first_year: int = 2000, last_year: int = 2023,
                   forecast_year: int = 2024, min_years: int = 5) -> DataFrame:
    """Least-squares line of yearly tonnes per country, with a forecast.

    Two aggregation passes over the small per-country-year totals: means
    first, then centred sums, which keeps the arithmetic stable for large
    tonnages.
    """
    t = totals.where(F.col("year").between(first_year, last_year)).select(
        "country", (F.col("year") - first_year).cast("double").alias("x"), F.col("total_tonnes").alias("y"))
    means = t.groupBy("country").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                                     F.min("y").alias("ymin"), F.max("y").alias("ymax"))
    centred = t.join(means.where(F.col("n") >= min_years), "country")
    sums = centred.groupBy("country", "n", "mx", "my", "ymin", "ymax").agg(
        F.sum((F.col("x") - F.col("mx")) * (F.col("y") - F.col("my"))).alias("sxy"),
        F.sum(F.pow(F.col("x") - F.col("mx"), 2)).alias("sxx"),
        F.sum(F.pow(F.col("y") - F.col("my"), 2)).alias("syy"))
    slope = F.col("sxy") / F.col("sxx")
    level = F.col("my") - slope * F.col("mx")
    r2 = F.when(F.col("ymin") != F.col("ymax"), F.pow(F.col("sxy"), 2) / (F.col("sxx") * F.col("syy")))
    return sums.select("country", F.col("n").cast("int").alias("years_used"), slope.alias("slope"),
                       level.alias("level_2000"),
                       (level + slope * F.lit(float(forecast_year - first_year))).alias("forecast_2024"),
                       r2.alias("r2"))


def median_value_approx(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of live-weight values per year (rank error about n / accuracy)."""
    kept = kept_values(wide, [UNIT]).where(F.col(UNIT) == TONNES)
    return kept.groupBy("year").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("value", 0.5, accuracy).alias("median_tonnes"))


def distinct_series_approx(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct series with a value per year."""
    kept = kept_values(wide, SERIES)
    return kept.groupBy("year").agg(F.approx_count_distinct(F.struct(*SERIES), rsd).alias("approx_series"))


FIGURE_KEYS = [*SERIES_OUT.values(), "year"]
FIGURE_VALUES = ["value", "flag", SOURCE]


def figure_candidates(wide: DataFrame, listing: DataFrame) -> DataFrame:
    """Every kept value with its series, year and the modification time of its download."""
    return file_age(kept_values(wide), listing).select(
        *[F.col(k).alias(v) for k, v in SERIES_OUT.items()], "year", *FIGURE_VALUES, F.col("_file_time").alias("file_time"))


def newest_figure() -> list[str]:
    """The order in which a year's figures replace each other: newest download, then largest value and flag."""
    return ["file_time", SOURCE, "value", "flag"]


def long_upsert(wide: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per series and year, from the newest download holding a value.

    Newest is by the file's modification time in the listing (unlisted files
    are oldest, ties go to the larger path); within a file the largest value,
    then the largest flag, wins.
    """
    return newest_wins(figure_candidates(wide, listing), FIGURE_KEYS, newest_figure(), FIGURE_VALUES)


def merge_figures(wide: DataFrame, listing: DataFrame, store: str) -> DataFrame:
    """Merge downloads into the long table at ``store`` and return all that it holds then."""
    merged = merge_version(figure_candidates(wide, listing), store, FIGURE_KEYS, newest_figure(),
                           [*FIGURE_VALUES, "file_time"])
    return merged.select(*FIGURE_KEYS, *FIGURE_VALUES)


def revisions(wide: DataFrame, listing: DataFrame) -> DataFrame:
    """Figures that a newer download changed, each with the value and flag of the download before."""
    figure = F.max(F.struct("value", "flag")).alias("_new")
    files = file_age(kept_values(wide).groupBy(*SERIES, "year", SOURCE).agg(figure), listing)
    by_age = Window.partitionBy(*SERIES, "year").orderBy("_file_time", SOURCE)
    pairs = files.withColumns({"_old": F.lag("_new").over(by_age), "old_file": F.lag(SOURCE).over(by_age)})
    value, old = F.col("_new.value"), F.col("_old.value")
    return pairs.where(F.col("old_file").isNotNull() & (F.col("_new") != F.col("_old"))).select(
        *[F.col(k).alias(v) for k, v in SERIES_OUT.items()], "year", SOURCE, value.alias("value"),
        F.col("_new.flag").alias("flag"), "old_file", old.alias("old_value"), F.col("_old.flag").alias("old_flag"),
        F.when(old != 0, value / old - 1).alias("change"))


def production_pivot(totals: DataFrame, years: list[int]) -> DataFrame:
    """Live-weight tonnes by country, one column per year; the given years spare a search for them."""
    return totals.groupBy("country").pivot("year", years).agg(F.first("total_tonnes")).select(
        "country", *[F.col(f"`{y}`").alias(f"y{y}") for y in years])


def versus_indicator(wide: DataFrame, countries: DataFrame, farmed: DataFrame) -> DataFrame:
    """Download tonnage against the farmed-fish indicator per ISO code and year."""
    totals = tonnage_totals(wide)
    codes = F.broadcast(countries.where(F.col("iso3").isNotNull())
                        .select(F.col("name_en").alias("country"), "iso3"))
    download = (totals.join(codes, "country")
                .groupBy("iso3", "year").agg(F.sum("total_tonnes").alias("download_tonnes")))
    value = lenient_double(F.col("er_fsh_aqua_mt"))
    indicator = (farmed.select(F.col("Code").alias("iso3"), strict_int(F.col("Year")).alias("year"), value.alias("v"))
                 .where(F.col("iso3").isNotNull() & F.col("year").isNotNull() & F.col("v").isNotNull() & ~F.isnan("v"))
                 .groupBy("iso3", "year").agg(F.sum("v").alias("indicator_tonnes")))
    joined = download.join(indicator, ["iso3", "year"])
    ratio = F.when(F.col("indicator_tonnes") != 0, F.col("download_tonnes") / F.col("indicator_tonnes"))
    return joined.select("iso3", "year", "download_tonnes", "indicator_tonnes", ratio.alias("ratio"))


# ---------------------------------------------------------------- jobs over stored tables

def _wide(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.AQUACULTURE_WIDE)


def aquaculture_long(spark: SparkSession, root: str) -> DataFrame:
    return to_long(_wide(spark, root))


def aquaculture_long_float32(spark: SparkSession, root: str) -> DataFrame:
    return to_long(_wide(spark, root), value_type="float")


def unpivot_years_job(spark: SparkSession, root: str) -> DataFrame:
    return unpivoted(_wide(spark, root))


def aquaculture_wide_validation(spark: SparkSession, root: str) -> DataFrame:
    return validation(_wide(spark, root))


def aquaculture_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows(_wide(spark, root))


def aquaculture_country_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return tonnage_totals(_wide(spark, root))


def aquaculture_top_producers(spark: SparkSession, root: str) -> DataFrame:
    return top_producers(tonnage_totals(_wide(spark, root)))


def aquaculture_flag_share(spark: SparkSession, root: str) -> DataFrame:
    return flag_share(_wide(spark, root))


def aquaculture_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return yoy_growth(tonnage_totals(_wide(spark, root)))


def aquaculture_series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return series_coverage(_wide(spark, root))


def aquaculture_environment_mix(spark: SparkSession, root: str) -> DataFrame:
    return environment_mix(_wide(spark, root))


def aquaculture_country_match(spark: SparkSession, root: str) -> DataFrame:
    return country_match(_wide(spark, root), tables.read_table(spark, root, tables.COUNTRY_NAMES))


def aquaculture_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return trend_forecast(tonnage_totals(_wide(spark, root)))


def aquaculture_median_value_approx(spark: SparkSession, root: str) -> DataFrame:
    return median_value_approx(_wide(spark, root))


def aquaculture_distinct_series_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_series_approx(_wide(spark, root))


def aquaculture_long_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge all downloads into the long table at ``store`` (a new one by default) and return it."""
    return merge_figures(_wide(spark, root), tables.read_table(spark, root, tables.LANDING_FILES),
                         store or scratch_folder(spark, "aquaculture-figures"))


def aquaculture_revisions(spark: SparkSession, root: str) -> DataFrame:
    return revisions(_wide(spark, root), tables.read_table(spark, root, tables.LANDING_FILES))


def aquaculture_production_pivot(spark: SparkSession, root: str) -> DataFrame:
    wide = _wide(spark, root)
    return production_pivot(tonnage_totals(wide), sorted((y for y, _, _ in year_columns(wide)), reverse=True))


def fishery_vs_aquaculture(spark: SparkSession, root: str) -> DataFrame:
    return versus_indicator(_wide(spark, root), tables.read_table(spark, root, tables.COUNTRY_NAMES),
                            tables.read_table(spark, root, tables.FARMED_FISH))


LONG_COLUMNS = ["country", "unit", "year", "value", "flag"]


def aquaculture_csv_by_year(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the long table as header CSV, one folder per year (all earlier folders replaced), and read it back typed."""
    out = output or scratch_folder(spark, "aquaculture-by-year")
    csv_write_by_key(aquaculture_long(spark, root), out, "year")
    text = read_by_key(spark, out, LONG_COLUMNS)
    return text.select("country", "unit", strict_int("year").alias("year"), lenient_double("value").alias("value"),
                       "flag")


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

LONG_TABLE_SQL = LONG_ROWS

LONG_TABLE_FLOAT32_SQL = f"SELECT country, unit, year, CAST(value AS FLOAT) AS value, flag FROM ({LONG_ROWS})"

UNPIVOTED_CELLS_SQL = f"""
SELECT country_name_en AS country, species_name_en AS species, area_name_en AS area,
       environment_name_en AS environment, unit_name AS unit, source_file,
       CAST(year AS INTEGER) AS year, v AS value, f AS flag
FROM (SELECT *, {year_cells()} FROM aquaculture_wide)
"""

COUNTRY_YEAR_TOTALS_SQL = f"""
SELECT country, year, sum(value) AS total_tonnes, count(*) AS value_rows,
       count(*) FILTER (WHERE flag = 'E') AS estimated
FROM ({LONG_ROWS}) WHERE unit = 'Tonnes - live weight' GROUP BY country, year
"""

TOP_PRODUCERS_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, country, total_tonnes FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_tonnes DESC, country ASC) AS rank
  FROM ({COUNTRY_YEAR_TOTALS_SQL})) WHERE rank <= 10
"""

YOY_GROWTH_SQL = f"""
WITH t AS ({COUNTRY_YEAR_TOTALS_SQL})
SELECT cur.country, cur.year, cur.total_tonnes, prev.total_tonnes AS previous_tonnes,
       CASE WHEN prev.total_tonnes <> 0 THEN cur.total_tonnes / prev.total_tonnes - 1 END AS growth
FROM t cur JOIN t prev ON cur.country = prev.country AND cur.year = prev.year + 1
"""

FLAG_SHARE_SQL = f"""
SELECT year, flag, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM ({LONG_ROWS}) GROUP BY year, flag
"""

DUPLICATE_ROWS_SQL = """
SELECT any_value(source_file) AS source_file, any_value(country_name_en) AS country,
       any_value(species_name_en) AS species, any_value(area_name_en) AS area,
       any_value(environment_name_en) AS environment, any_value(unit_name) AS unit, count(*) AS copies
FROM aquaculture_wide t GROUP BY t HAVING count(*) > 1
"""

PRODUCTION_PIVOT_SQL = f"""
SELECT country, {', '.join(f'max(total_tonnes) FILTER (WHERE year = {y}) AS y{y}' for y in DOWNLOAD_YEARS)}
FROM ({COUNTRY_YEAR_TOTALS_SQL}) GROUP BY country
"""

REVISIONS_SQL = f"""
WITH kept AS (
  SELECT * EXCLUDE (v), {lenient('v')} AS value FROM (
    SELECT country_name_en AS country, species_name_en AS species, area_name_en AS area, environment_name_en AS environment,
           unit_name AS unit, source_file, {year_cells()} FROM aquaculture_wide)
  WHERE country IS NOT NULL AND unit IS NOT NULL AND f IS NOT NULL),
files AS (
  SELECT country, species, area, environment, unit, CAST(year AS INTEGER) AS year, source_file,
         max({{'value': value, 'flag': f}}) AS new
  FROM kept WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
pairs AS (
  SELECT files.*, lag(new) OVER w AS old, lag(source_file) OVER w AS old_file
  FROM files LEFT JOIN landing_files ON path = source_file
  WINDOW w AS (PARTITION BY country, species, area, environment, unit, year
               ORDER BY modification_time NULLS FIRST, source_file))
SELECT country, species, area, environment, unit, year, source_file, new.value AS value, new.flag AS flag, old_file,
       old.value AS old_value, old.flag AS old_flag,
       CASE WHEN old.value <> 0 THEN new.value / old.value - 1 END AS change
FROM pairs WHERE old_file IS NOT NULL AND (new.value <> old.value OR new.flag <> old.flag)
"""

ENVIRONMENT_MIX_SQL = f"""
WITH kept AS (
  SELECT country, year, env, value FROM (
    SELECT country_name_en AS country, environment_name_en AS env, unit_name AS unit, CAST(year AS INTEGER) AS year,
           f, {lenient('v')} AS value
    FROM (SELECT country_name_en, environment_name_en, unit_name, {year_cells()} FROM aquaculture_wide))
  WHERE country IS NOT NULL AND unit = 'Tonnes - live weight' AND f IS NOT NULL AND value IS NOT NULL
    AND NOT isnan(value)),
sums AS (
  SELECT country, year,
         coalesce(sum(value) FILTER (WHERE env = 'Freshwater'), 0) AS freshwater_tonnes,
         coalesce(sum(value) FILTER (WHERE env = 'Brackishwater'), 0) AS brackish_tonnes,
         coalesce(sum(value) FILTER (WHERE env = 'Marine'), 0) AS marine_tonnes,
         coalesce(sum(value) FILTER (WHERE env NOT IN ('Freshwater', 'Brackishwater', 'Marine')), 0) AS other_tonnes
  FROM kept GROUP BY country, year)
SELECT *, CASE WHEN freshwater_tonnes + brackish_tonnes + marine_tonnes + other_tonnes <> 0
               THEN marine_tonnes / (freshwater_tonnes + brackish_tonnes + marine_tonnes + other_tonnes) END AS marine_share
FROM sums
"""
