"""Marine forecast bulletins: crawled pages to dated ten-field area records,
plus crawl-quality and per-area history reports.

A page holds forecast items (one per sea area) with up to three text lines.
Only successful pages count for records, and a same-day recrawl of a url
replaces the earlier fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.functions import bulletin as B
from tidewater.functions import snapshot_name, ustrip
from tidewater.sources.html import html_items

FIELDS = ["rain", "whirlwind", "strong_gust", "gust_level", "visibility", "visibility_in_rain",
          "wind_direction", "wind_level", "wave_height"]


def items(pages: DataFrame) -> DataFrame:
    """Every forecast item of every page, whatever its status."""
    return html_items(pages)


def clean_lines(item_rows: DataFrame) -> DataFrame:
    lines = B.clean_lines(F.col("raw_lines"))
    out = item_rows.withColumn("lines", lines)
    return out.select("page_id", "snapshot_date", "item_index", "area", "lines",
                      F.size("lines").cast("int").alias("line_count"),
                      B.line(F.col("lines"), 0).alias("L0"), B.line(F.col("lines"), 1).alias("L1"),
                      B.line(F.col("lines"), 2).alias("L2"))


def fields(lined: DataFrame, derive_gust: bool = False) -> DataFrame:
    """The nine forecast fields from lines L0 to L2."""
    l0, l1, l2 = F.col("L0"), F.col("L1"), F.col("L2")
    return lined.withColumns({
        "rain": B.rain(l0), "whirlwind": B.whirlwind(l0), "strong_gust": B.strong_gust(l0, derive_gust),
        "gust_level": B.gust_level(l0), "visibility": B.visibility(l1), "visibility_in_rain": B.visibility_in_rain(l1),
        "wind_direction": B.wind_direction(l2), "wind_level": B.wind_level(l2), "wave_height": B.wave_height(l2)})


def latest_fetches(pages: DataFrame) -> DataFrame:
    """``page_id, fetched_at`` of the latest successful fetch (then larger page id) per url and day."""
    latest = F.max(F.struct("fetched_at", "page_id")).alias("_latest")
    best = pages.where(F.col("status") == 200).groupBy("url", "snapshot_date").agg(latest)
    return best.select("_latest.page_id", "_latest.fetched_at")


def fetched_records(pages: DataFrame, derive_gust: bool = False) -> DataFrame:
    """The nine fields of every item of the latest fetches, with ``fetched_at``.

    Pages are parsed where they are stored and replaced fetches leave afterwards, so no page text is shuffled.
    """
    parsed = fields(clean_lines(items(pages.where(F.col("status") == 200))), derive_gust)
    return parsed.select("snapshot_date", "page_id", "item_index", "area", *FIELDS).join(latest_fetches(pages), "page_id")


def records(pages: DataFrame, derive_gust: bool = False) -> DataFrame:
    """One ten-field record per item of each kept page, dated by its snapshot day."""
    return fetched_records(pages, derive_gust).select("snapshot_date", "page_id", "item_index", "area", *FIELDS)


def area_day_records(pages: DataFrame) -> DataFrame:
    """One record per stripped area name and day: latest fetch, larger page id, first item."""
    rec = fetched_records(pages).withColumn("area_key", ustrip("area")).where(F.col("area_key").isNotNull())
    order = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("item_index")).alias("neg_item"),
                     *[F.col(c) for c in FIELDS], F.col("item_index"))
    best = rec.groupBy("area_key", "snapshot_date").agg(F.max(order).alias("_b"))
    return best.select("area_key", "snapshot_date", F.col("_b.page_id").alias("page_id"),
                       F.col("_b.item_index").alias("item_index"), *[F.col(f"_b.{c}").alias(c) for c in FIELDS],
                       F.col("_b.fetched_at").alias("fetched_at"))


def area_history(pages: DataFrame) -> DataFrame:
    daily = area_day_records(pages)
    return daily.groupBy("area_key").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("rain") == B.YES, 1)).alias("rain_days"),
        F.count(F.when(F.col("whirlwind") == B.YES, 1)).alias("whirlwind_days"),
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"))


def latest_per_area(pages: DataFrame) -> DataFrame:
    daily = area_day_records(pages)
    order = F.struct("snapshot_date", "fetched_at", "page_id", (-F.col("item_index")).alias("neg_item"),
                     "item_index", *FIELDS)
    best = daily.groupBy("area_key").agg(F.max(order).alias("_b"))
    cols = ["snapshot_date", "page_id", "item_index", "rain", "whirlwind", "gust_level", "visibility",
            "wind_direction", "wind_level", "wave_height"]
    return best.select("area_key", *[F.col(f"_b.{c}").alias(c) for c in cols])


def wind_changes(pages: DataFrame) -> DataFrame:
    """Days whose wind force text differs from the area's previous forecast day."""
    daily = area_day_records(pages)
    w = Window.partitionBy("area_key").orderBy("snapshot_date")
    seq = daily.select("area_key", "snapshot_date", "wind_level",
                       F.lag("snapshot_date").over(w).alias("prev_date"),
                       F.lag("wind_level").over(w).alias("prev_wind_level"))
    changed = seq.where(F.col("prev_date").isNotNull() & (F.col("wind_level") != F.col("prev_wind_level")))
    return changed.select("area_key", "snapshot_date", "prev_date", "wind_level", "prev_wind_level")


def danger_spells(pages: DataFrame, force: float = 6.0, wave: float = 2.0) -> DataFrame:
    """Runs of consecutive days per area with wind or gusts of ``force``, or waves of ``wave`` metres, or more."""
    high = {c: B.range_bounds(F.col(c))[1] for c in ("wind_level", "gust_level", "wave_height")}
    days = area_day_records(pages).select(
        "area_key", "snapshot_date", F.greatest(high["wind_level"], high["gust_level"]).alias("force"),
        high["wave_height"].alias("wave"))
    rough = days.where((F.col("force") >= force) | (F.col("wave") >= wave))
    by_day = Window.partitionBy("area_key").orderBy("snapshot_date")
    runs = rough.withColumn("_run", F.date_sub("snapshot_date", F.row_number().over(by_day)))
    return runs.groupBy("area_key", "_run").agg(
        F.min("snapshot_date").alias("start_date"), F.max("snapshot_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"), F.max("force").alias("max_force"), F.max("wave").alias("max_wave")).drop("_run")


def numeric_ranges(pages: DataFrame) -> DataFrame:
    rec = records(pages)
    wind = B.range_bounds(F.col("wind_level"))
    gust = B.range_bounds(F.col("gust_level"))
    wave = B.range_bounds(F.col("wave_height"))
    vis = B.range_bounds(F.col("visibility"))
    rain_vis = B.range_bounds(F.col("visibility_in_rain"))
    return rec.select("page_id", "item_index", wind[0].alias("wind_low"), wind[1].alias("wind_high"),
                      gust[0].alias("gust_low"), gust[1].alias("gust_high"), wave[0].alias("wave_low"),
                      wave[1].alias("wave_high"), vis[0].alias("visibility_km"),
                      rain_vis[0].alias("rain_visibility_low"), rain_vis[1].alias("rain_visibility_high"))


def crawl_failures(pages: DataFrame) -> DataFrame:
    """Pages that failed, held no items, were replaced by a later fetch, or were fetched late."""
    base = pages.select("page_id", "url", "snapshot_date", "status", "fetched_at")
    with_items = items(pages.where(F.col("status") == 200)).select("page_id").distinct()
    w = Window.partitionBy("url", "snapshot_date")
    newest = F.max(F.struct("fetched_at", "page_id")).over(w)
    flagged = base.join(with_items.withColumn("_has_items", F.lit(True)), "page_id", "left").withColumn("_newest", newest)
    reasons = F.array_compact(F.array(
        F.when(F.col("status") != 200, F.lit("http_error")),
        F.when((F.col("status") == 200) & F.col("_has_items").isNull(), F.lit("no_items")),
        F.when(F.col("_newest") != F.struct("fetched_at", "page_id"), F.lit("superseded")),
        F.when(F.to_date("fetched_at") > F.col("snapshot_date"), F.lit("late"))))
    return flagged.select("page_id", F.explode(reasons).alias("reason"), "url", "snapshot_date", "status")


def failed_days(pages: DataFrame) -> DataFrame:
    """Snapshot days on which no page succeeded with items; such a day's load must fail."""
    good = items(pages.where(F.col("status") == 200)).select("page_id").distinct()
    per_day = pages.join(good.withColumn("_good", F.lit(1)), "page_id", "left").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("pages"), F.count("_good").alias("good_pages"))
    return per_day.where(F.col("good_pages") == 0)


def snapshot_names(pages: DataFrame) -> DataFrame:
    return pages.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("pages")).select(
        "snapshot_date", snapshot_name("snapshot_date").alias("file_name"), "pages")


# ---------------------------------------------------------------- jobs over stored tables

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.BULLETIN_PAGES)


def html_records(spark, root):
    return items(_pages(spark, root))


def bulletin_clean_lines(spark, root):
    return clean_lines(items(_pages(spark, root))).drop("snapshot_date")


def _all_fields(spark, root):
    return fields(clean_lines(items(_pages(spark, root))))


def bulletin_hazard_flags(spark, root):
    return _all_fields(spark, root).select("page_id", "item_index", "rain", "whirlwind", "strong_gust", "gust_level")


def bulletin_visibility(spark, root):
    return _all_fields(spark, root).select("page_id", "item_index", "visibility", "visibility_in_rain")


def bulletin_wind(spark, root):
    return _all_fields(spark, root).select("page_id", "item_index", "wind_direction", "wind_level")


def bulletin_wave_height(spark, root):
    return _all_fields(spark, root).select("page_id", "item_index", "wave_height")


def marine_bulletin(spark, root):
    return records(_pages(spark, root))


def bulletin_area_history(spark, root):
    return area_history(_pages(spark, root))


def bulletin_latest_per_area(spark, root):
    return latest_per_area(_pages(spark, root))


def bulletin_wind_changes(spark, root):
    return wind_changes(_pages(spark, root))


def bulletin_danger_spells(spark, root):
    return danger_spells(_pages(spark, root))


def bulletin_numeric_ranges(spark, root):
    return numeric_ranges(_pages(spark, root))


def bulletin_crawl_failures(spark, root):
    return crawl_failures(_pages(spark, root))


def snapshot_name_job(spark, root):
    return snapshot_names(_pages(spark, root))
