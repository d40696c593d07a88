"""In-situ ocean observations: cleaning, quality reports and platform analytics.

Raw rows are one time step and depth level of a platform, all as text.
Cleaning keeps rows whose time, position and temperature quality flags are
good, types the values and normalises identifiers; the reports below build on
the clean rows, with the platform code canonicalised so that bytes-literal,
padded and upper-case variants of one platform agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.functions import (EARTH_RADIUS_KM, canonical_code, flag_is_good, haversine_km, is_number, lenient_double,
                                 parse_time, strict_int)
from tidewater.functions.geo import unit_vector_km
from tidewater.functions.time import epoch_micros
from tidewater.operators.components import connected_components
from tidewater.operators.offsets import common_offsets
from tidewater.operators.reshape import flatten_time_depth
from tidewater.operators.sequence import earlier_max, running_count, with_previous
from tidewater.operators.upsert import file_age, newest_wins
from tidewater.plans.sql_rules import CLEAN_OBSERVATIONS, CLEAN_TEMPERATURES, canonical, good_flag, iso_time, lenient, strip
from tidewater.session import scratch_folder, stored
from tidewater.sinks.versions import merge_version

QC_FLAGS = ["TIME_QC", "POSITION_QC", "TEMP_QC"]
NUMERIC = ["TIME_QC", "LATITUDE", "LONGITUDE", "POSITION_QC", "DEPH_QC", "TEMP", "TEMP_QC"]
CLEAN_COLUMNS = ["TIME", "TIME_QC", "LATITUDE", "LONGITUDE", "POSITION_QC", "DC_REFERENCE", "TRAJECTORY",
                 "DEPH_QC", "TEMP", "TEMP_QC", "source_file"]
RAW_COLUMNS = ["TIME", "DEPTH", "TIME_QC", "LATITUDE", "LONGITUDE", "POSITION_QC", "DC_REFERENCE", "TRAJECTORY",
               "DEPH", "DEPH_QC", "TEMP", "TEMP_QC"]
# Plausible sea temperatures (deg C) for the temperature statistics.
TEMP_RANGE = (-5.0, 45.0)
SIX_HOURS = 6 * 3600


def qc_pass(flags: list[str] = QC_FLAGS) -> Column:
    cond = F.lit(True)
    for f in flags:
        cond = cond & flag_is_good(f)
    return cond


def with_raw_columns(raw: DataFrame) -> DataFrame:
    """Add any raw column a file lacks (``DEPH_QC`` appears only in some files) as NULL text."""
    missing = [c for c in RAW_COLUMNS + ["source_file"] if c not in raw.columns]
    return raw.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else raw


def clean(raw: DataFrame) -> DataFrame:
    """Quality-filtered, typed observations with normalised identifiers.

    Identifiers lose surrounding spaces only (a bytes wrapper and the padding
    inside it stay); bad time text becomes NULL and the row stays.
    """
    raw = with_raw_columns(raw)
    typed = {c: lenient_double(c) for c in NUMERIC}
    typed["TIME"] = parse_time("TIME")
    typed["TRAJECTORY"] = F.trim(F.lower(F.col("TRAJECTORY")))
    typed["DC_REFERENCE"] = F.trim(F.col("DC_REFERENCE"))
    return raw.where(qc_pass()).select(*[typed[c].alias(c) if c in typed else F.col(c) for c in CLEAN_COLUMNS])


def platform_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("platform", canonical_code("TRAJECTORY"))


def clean_temperatures(cleaned: DataFrame) -> DataFrame:
    """Clean rows usable for temperature statistics: time known, temperature plausible."""
    lo, hi = TEMP_RANGE
    return platform_rows(cleaned).where(F.col("TIME").isNotNull() & F.col("TEMP").between(lo, hi))


def on_globe(df: DataFrame) -> DataFrame:
    return df.where(F.col("LATITUDE").between(-90.0, 90.0) & F.col("LONGITUDE").between(-180.0, 180.0))


# ---------------------------------------------------------------- reports

def platform_ids(raw: DataFrame) -> DataFrame:
    agg = raw.groupBy(F.col("TRAJECTORY").alias("raw_trajectory")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("source_file").alias("files"))
    return agg.select("raw_trajectory", canonical_code("raw_trajectory").alias("platform"), "row_count", "files")


def daily_stats(cleaned: DataFrame) -> DataFrame:
    rows = clean_temperatures(cleaned)
    return rows.groupBy("platform", F.to_date("TIME").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("TEMP").alias("min_temp"), F.max("TEMP").alias("max_temp"),
        F.avg("TEMP").alias("mean_temp"))


def platform_summary(cleaned: DataFrame) -> DataFrame:
    rows = platform_rows(cleaned)
    inside = F.col("LATITUDE").between(-90.0, 90.0) & F.col("LONGITUDE").between(-180.0, 180.0)
    return rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("source_file").alias("files"),
        F.min("TIME").alias("first_time"), F.max("TIME").alias("last_time"),
        F.min(F.when(inside, F.col("LATITUDE"))).alias("min_lat"), F.max(F.when(inside, F.col("LATITUDE"))).alias("max_lat"),
        F.min(F.when(inside, F.col("LONGITUDE"))).alias("min_lon"), F.max(F.when(inside, F.col("LONGITUDE"))).alias("max_lon"))


def qc_report(raw: DataFrame) -> DataFrame:
    raw = with_raw_columns(raw)

    def bad(flag):
        return F.count(F.when(~flag_is_good(flag), 1))

    temp = lenient_double("TEMP")
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(qc_pass(), 1)).alias("passed"),
        bad("TIME_QC").alias("time_qc_bad"), bad("POSITION_QC").alias("position_qc_bad"), bad("TEMP_QC").alias("temp_qc_bad"),
        F.count(F.when(parse_time("TIME").isNull(), 1)).alias("time_unparsed"),
        F.count(F.when(temp.isNull() | F.isnan(temp), 1)).alias("temp_not_number"),
        F.max(F.col("DEPH_QC").isNotNull()).alias("has_deph_qc"))


def duplicate_observations(raw: DataFrame) -> DataFrame:
    """Rows that occur more than once. Equal rows are brought together first, so both counts need one shuffle."""
    raw = with_raw_columns(raw).select(*RAW_COLUMNS, "source_file").repartition(*RAW_COLUMNS)
    groups = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"),
                                           F.count_distinct("source_file").alias("files"))
    return groups.where(F.col("copies") > 1).select("TRAJECTORY", "DC_REFERENCE", "DEPTH", "TIME", "copies", "files")


OBSERVATION_KEYS = ["platform", "reference", "depth"]
OBSERVATION_VALUES = ["TIME", "LATITUDE", "LONGITUDE", "TEMP", "source_file"]


def observation_candidates(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Good observations with their keys and the modification time of their file."""
    raw = with_raw_columns(raw).withColumn("_depth", strict_int("DEPTH"))
    rows = (raw.where(qc_pass())
            .select(parse_time("TIME").alias("TIME"), lenient_double("LATITUDE").alias("LATITUDE"),
                    lenient_double("LONGITUDE").alias("LONGITUDE"), lenient_double("TEMP").alias("TEMP"),
                    canonical_code(F.trim(F.lower(F.col("TRAJECTORY")))).alias("platform"),
                    canonical_code(F.trim(F.col("DC_REFERENCE")), lowercase=False).alias("reference"),
                    F.col("_depth").alias("depth"), "source_file"))
    return file_age(rows, listing).withColumnRenamed("_file_time", "file_time")


def newest_observation() -> list[Column | str]:
    """The order in which a key's observations replace each other: newest file, then largest temperature."""
    usable = F.col("TEMP").isNotNull() & ~F.isnan("TEMP")
    return ["file_time", "source_file", usable, F.when(usable, F.col("TEMP")), "TIME", "LATITUDE", "LONGITUDE"]


def observation_upsert(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per (platform, reference, depth) from the newest file holding it."""
    return newest_wins(observation_candidates(raw, listing), OBSERVATION_KEYS, newest_observation(), OBSERVATION_VALUES)


def merge_observations(raw: DataFrame, listing: DataFrame, store: str) -> DataFrame:
    """Merge observations into the table at ``store`` and return all that it holds then."""
    merged = merge_version(observation_candidates(raw, listing), store, OBSERVATION_KEYS, newest_observation(),
                           [*OBSERVATION_VALUES, "file_time"])
    return merged.select(*OBSERVATION_KEYS, *OBSERVATION_VALUES)


def _grid_day() -> list[Column]:
    """The day and one-degree cell of an observation."""
    return [F.to_date("TIME").alias("day"), F.floor("LATITUDE").cast("int").alias("lat_cell"),
            F.floor("LONGITUDE").cast("int").alias("lon_cell")]


def platform_offsets(cleaned: DataFrame) -> DataFrame:
    """Each platform's constant temperature offset from those that measured the same waters on the same days.

    A platform's mean per one-degree cell and day counts once, however many observations it has.
    """
    means = on_globe(clean_temperatures(cleaned)).groupBy("platform", *_grid_day()).agg(F.avg("TEMP").alias("mean_temp"))
    return common_offsets(means, "platform", ["day", "lat_cell", "lon_cell"], "mean_temp")


def grid_daily_mean(cleaned: DataFrame) -> DataFrame:
    rows = on_globe(clean_temperatures(cleaned))
    return rows.groupBy(*_grid_day()).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("platform").alias("platforms"), F.avg("TEMP").alias("mean_temp"))


FILL_RADIUS_KM = 500.0


def cells_nearby(spark: SparkSession) -> DataFrame:
    """For each row of one-degree cells, the cells within the fill radius: their row, steps eastward and distance.

    The grid fixes its size: about 25,000 rows, whatever the observations.
    """
    reach = int(FILL_RADIUS_KM / (EARTH_RADIUS_KM * math.pi / 180)) + 1
    rows = spark.range(-90, 90).select(F.col("id").cast("int").alias("lat_cell"))
    pairs = rows.select("lat_cell", F.explode(F.sequence(
        F.greatest(F.col("lat_cell") - reach, F.lit(-90)), F.least(F.col("lat_cell") + reach, F.lit(89)))).alias("to_lat"))
    turned = pairs.select("*", F.explode(F.sequence(F.lit(-180), F.lit(179))).alias("east"))
    km = haversine_km(F.col("lat_cell") + 0.5, F.lit(0.0), F.col("to_lat") + 0.5, F.col("east").cast("double"))
    return turned.withColumn("km", km).where(F.col("km") <= FILL_RADIUS_KM)


def gap_filled_map(cleaned: DataFrame) -> DataFrame:
    """Daily mean temperatures of one-degree cells; cells near observed ones get their distance-weighted mean."""
    cells = on_globe(clean_temperatures(cleaned)).groupBy(
        F.to_date("TIME").alias("day"), F.least(F.floor("LATITUDE"), F.lit(89)).cast("int").alias("lat_cell"),
        (F.pmod(F.floor("LONGITUDE") + 180, F.lit(360)) - 180).cast("int").alias("lon_cell")).agg(F.avg("TEMP").alias("mean"))
    offered = cells.join(F.broadcast(cells_nearby(cleaned.sparkSession)), "lat_cell").select(
        "day", F.col("to_lat").alias("lat_cell"),
        (F.pmod(F.col("lon_cell") + F.col("east") + 180, F.lit(360)) - 180).cast("int").alias("lon_cell"), "mean", "km")
    weight = F.when(F.col("km") > 0, 1 / (F.col("km") * F.col("km")))
    filled = offered.groupBy("day", "lat_cell", "lon_cell").agg(
        F.max(F.when(F.col("km") == 0, F.col("mean"))).alias("own"), F.min("km").alias("nearest_km"),
        (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("nearby"), F.count(F.lit(1)).alias("n"))
    observed = F.col("own").isNotNull()
    return filled.select("day", "lat_cell", "lon_cell", observed.alias("observed"), F.coalesce("own", "nearby").alias("temp"),
                         F.when(observed, F.lit(1)).otherwise(F.col("n")).cast("long").alias("sources"), "nearest_km")


def track_fixes(cleaned: DataFrame) -> DataFrame:
    """One position per platform and time: the smallest latitude, then longitude."""
    rows = on_globe(platform_rows(cleaned).where(F.col("TIME").isNotNull()))
    fix = rows.groupBy("platform", "TIME").agg(F.min(F.struct("LATITUDE", "LONGITUDE")).alias("_p"))
    return fix.select("platform", "TIME", F.col("_p.LATITUDE").alias("LATITUDE"), F.col("_p.LONGITUDE").alias("LONGITUDE"))


def track_distance(cleaned: DataFrame) -> DataFrame:
    fixes = with_previous(track_fixes(cleaned), ["platform"], "TIME", ["LATITUDE", "LONGITUDE"])
    step = F.when(F.col("prev_TIME").isNotNull(),
                  haversine_km("prev_LATITUDE", "prev_LONGITUDE", "LATITUDE", "LONGITUDE")).otherwise(F.lit(0.0))
    return fixes.groupBy("platform").agg(
        F.count(F.lit(1)).alias("fixes"), F.min("TIME").alias("first_time"), F.max("TIME").alias("last_time"),
        F.sum(step).alias("total_km"))


def temperature_spikes(raw: DataFrame, threshold: float = 3.0, max_gap_seconds: int = SIX_HOURS) -> DataFrame:
    """Surface temperature jumps above ``threshold`` between consecutive times of a platform."""
    surface = clean_temperatures(clean(with_raw_columns(raw).where(F.col("DEPTH") == "0")))
    per_time = surface.groupBy("platform", "TIME").agg(F.avg("TEMP").alias("temp"))
    seq = with_previous(per_time, ["platform"], "TIME", ["temp"])
    gap = epoch_micros("TIME") - epoch_micros("prev_TIME")
    jumps = seq.where(F.col("prev_TIME").isNotNull() & (gap <= max_gap_seconds * 1_000_000)
                      & (F.abs(F.col("temp") - F.col("prev_temp")) > threshold))
    return jumps.select("platform", "TIME", F.col("prev_TIME").alias("prev_time"), "temp", "prev_temp",
                        (F.col("temp") - F.col("prev_temp")).alias("jump"))


def track_segments(cleaned: DataFrame, max_gap_seconds: int = SIX_HOURS) -> DataFrame:
    times = platform_rows(cleaned).where(F.col("TIME").isNotNull()).select("platform", "TIME").distinct()
    seq = with_previous(times, ["platform"], "TIME", [])
    gap = epoch_micros("TIME") - epoch_micros("prev_TIME")
    starts = seq.withColumn("_start", F.when(F.col("prev_TIME").isNull() | (gap > max_gap_seconds * 1_000_000), 1).otherwise(0))
    numbered = running_count(starts, ["platform"], "TIME", "_start", "segment")
    return numbered.groupBy("platform", "segment").agg(
        F.min("TIME").alias("start_time"), F.max("TIME").alias("end_time"), F.count(F.lit(1)).alias("times"))


def platform_count_approx(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = clean_temperatures(cleaned)
    return rows.groupBy(F.to_date("TIME").alias("day")).agg(F.approx_count_distinct("platform", rsd).alias("approx_platforms"))


def temp_quantiles_approx(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = clean_temperatures(cleaned).where(F.col("LATITUDE").between(-90.0, 90.0))
    band = (F.floor(F.col("LATITUDE") / 10) * 10).cast("int")
    q = rows.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("TEMP", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return q.select("band", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def temp_anomaly(cleaned: DataFrame) -> DataFrame:
    """Each clean temperature against its platform's mean of the same day.

    The daily means are an aggregate joined back (not a window), so a
    platform-day holding many rows is split across tasks by the skew-join
    handling instead of landing in one window partition. A task looks its rows up in
    the means of its platform-days, so it holds those and never sorts the rows.
    """
    rows = clean_temperatures(cleaned).withColumn("_day", F.to_date("TIME"))
    means = rows.groupBy("platform", "_day").agg(F.avg("TEMP").alias("day_mean"), F.count(F.lit(1)).alias("day_n"))
    joined = rows.join(means.hint("shuffle_hash"), ["platform", "_day"])
    return joined.select("platform", "TIME", "source_file", "TEMP", "day_mean", "day_n",
                         (F.col("TEMP") - F.col("day_mean")).alias("anomaly"))


def late_files(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Files that arrived after a newer file of the same platform had covered their time."""
    rows = (raw.select("source_file", canonical_code("TRAJECTORY").alias("platform"), parse_time("TIME").alias("t"))
            .where(F.col("t").isNotNull()))
    per_file = rows.groupBy("source_file").agg(F.min("platform").alias("platform"), F.min("t").alias("min_time"),
                                               F.max("t").alias("max_time"))
    files = per_file.join(listing.select(F.col("path").alias("source_file"), "modification_time"), "source_file")
    seen = earlier_max(stored(files, "file-times"), ["platform"], ["modification_time", "source_file"], "max_time", "_earlier_max")
    return seen.select("source_file", "platform", "modification_time", "min_time", "max_time",
                       F.coalesce(F.col("_earlier_max") > F.col("min_time"), F.lit(False)).alias("late"))


CELL_RADII = 4  # width of a search cell, in search radii and in time windows
CELL = ["cell_x", "cell_y", "cell_z", "cell_time"]


def position_fixes(cleaned: DataFrame) -> DataFrame:
    """The distinct times and positions of each platform."""
    return on_globe(platform_rows(cleaned).where(F.col("TIME").isNotNull())).select(
        "platform", "TIME", "LATITUDE", "LONGITUDE").distinct()


def search_cells(fixes: DataFrame, radius_km: float, window_seconds: int) -> tuple[DataFrame, DataFrame]:
    """``fixes`` in cells of 3-D coordinates and time: once in their own cell, and in every cell their surroundings reach.

    Columns of the first begin with ``a_``, those of the second with ``b_``.
    """
    secs = epoch_micros("TIME") / F.lit(1_000_000.0)
    # A little further than asked, so that rounding never parts a pair at the very limit.
    axes = [(c, radius_km + 1e-6) for c in unit_vector_km(F.col("LATITUDE"), F.col("LONGITUDE"))] + [(secs, window_seconds + 1)]

    def cell(value: Column, reach: float) -> Column:
        return F.floor(value / (CELL_RADII * reach)).cast("int")

    def side(name: str) -> list[Column]:
        return [F.col(c).alias(f"{name}_{c}") for c in ("platform", "LATITUDE", "LONGITUDE")] + [secs.alias(f"{name}_s")]

    own = fixes.select(*side("a"), *[cell(v, reach).alias(c) for c, (v, reach) in zip(CELL, axes)])
    reached = fixes.select(*side("b"), *[F.sequence(cell(v - reach, reach), cell(v + reach, reach)).alias(c)
                                         for c, (v, reach) in zip(CELL, axes)])
    for c in CELL:
        reached = reached.withColumn(c, F.explode(c))
    return own, reached


def colocated_pairs(cleaned: DataFrame, radius_km: float = 10.0, window_seconds: int = 3600) -> DataFrame:
    """Distinct pairs of platforms with fixes within ``radius_km`` and ``window_seconds``.

    A join on cells several radii and windows wide: most fixes are copied to few cells, and
    each pair meets in exactly one, that of its first platform.
    """
    own, reached = search_cells(position_fixes(cleaned), radius_km, window_seconds)
    pairs = own.join(reached, CELL).where(
        (F.col("a_platform") < F.col("b_platform")) & (F.abs(F.col("a_s") - F.col("b_s")) <= window_seconds)
        & (haversine_km("a_LATITUDE", "a_LONGITUDE", "b_LATITUDE", "b_LONGITUDE") <= radius_km))
    return pairs.select(F.col("a_platform").alias("src"), F.col("b_platform").alias("dst")).distinct()


def platform_colocation(cleaned: DataFrame) -> DataFrame:
    platforms = on_globe(platform_rows(cleaned).where(F.col("TIME").isNotNull())).select(F.col("platform").alias("v")).distinct()
    comps = connected_components(platforms, colocated_pairs(cleaned))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(F.col("v").alias("platform"), F.col("component").alias("group_id"),
                                                  "group_size")


def realtime_qc(raw: DataFrame, max_spike: float = 6.000001) -> DataFrame:
    """A quality flag for every raw row: 1 when no test fails, else 4 with the first failed test.

    ``time``, ``position`` and ``range`` look at the row alone. ``spike`` compares the mean temperature
    of a platform, depth level and time with those at the times before and after it.
    """
    def inside(name, low, high):
        return F.coalesce(F.col(name).between(low, high), F.lit(False))

    rows = raw.select("source_file", canonical_code("TRAJECTORY").alias("platform"), "DC_REFERENCE", "DEPTH",
                      parse_time("TIME").alias("TIME"), lenient_double("TEMP").alias("TEMP"),
                      lenient_double("LATITUDE").alias("_lat"), lenient_double("LONGITUDE").alias("_lon"))
    rows = rows.withColumn("failed", F.when(F.col("TIME").isNull(), "time")
                           .when(~(inside("_lat", -90.0, 90.0) & inside("_lon", -180.0, 180.0)), "position")
                           .when(~inside("TEMP", -2.5, 40.0), "range"))
    series, key = ["platform", "DEPTH"], ["platform", "DEPTH", "TIME"]
    values = rows.where(F.col("failed").isNull()).groupBy(*key).agg(F.avg("TEMP").alias("v"))
    before = with_previous(values, series, "TIME", ["v"])
    triples = with_previous(before, series, "TIME", ["v", "prev_v", "prev_TIME"], prefix="mid_")
    step = (F.col("v") - F.col("mid_prev_v")) / 2
    height = F.abs(F.col("mid_v") - (F.col("mid_prev_v") + F.col("v")) / 2) - F.abs(step)
    spikes = triples.where(F.col("mid_prev_TIME").isNotNull() & (height > max_spike)).select(
        *series, F.col("mid_TIME").alias("TIME"), F.lit("spike").alias("_spike"))
    failed = F.coalesce("failed", "_spike")
    return rows.join(spikes, key, "left").select(
        "source_file", "platform", "DC_REFERENCE", "DEPTH", "TIME", "TEMP", failed.alias("failed"),
        F.when(failed.isNull(), 1).otherwise(4).alias("flag"))


def mixed_layer(raw: DataFrame, colder: float = 0.2) -> DataFrame:
    """Per cast, the depth at which the water is ``colder`` degrees below its shallowest level."""
    depth_flag = lenient_double("DEPH_QC")
    rows = with_raw_columns(raw).where(qc_pass() & (F.col("DEPH_QC").isNull() | depth_flag.isin(1.0, 7.0))).select(
        canonical_code(F.trim(F.lower(F.col("TRAJECTORY")))).alias("platform"),
        canonical_code(F.trim(F.col("DC_REFERENCE")), lowercase=False).alias("reference"),
        parse_time("TIME").alias("t"), lenient_double("DEPH").alias("d"), lenient_double("TEMP").alias("temp"))
    low, high = TEMP_RANGE
    rows = rows.where(F.col("temp").between(low, high) & (F.col("d") >= 0) & ~F.isnan("d"))
    levels = rows.groupBy("platform", "reference", "d").agg(F.avg("temp").alias("temp"), F.min("t").alias("t"))
    down = Window.partitionBy("platform", "reference").orderBy("d")
    levels = levels.withColumns({"top": F.first("temp").over(down), "d0": F.lag("d").over(down),
                                 "temp0": F.lag("temp").over(down)})
    share = (F.col("temp0") - F.col("top") + colder) / (F.col("temp0") - F.col("temp"))
    crossing = F.col("d0") + share * (F.col("d") - F.col("d0"))
    cold = F.col("top") - F.col("temp") >= colder - 1e-6
    casts = levels.groupBy("platform", "reference").agg(
        F.min("t").alias("time"), F.count(F.lit(1)).alias("levels"), F.min_by("temp", "d").alias("surface_temp"),
        F.max("d").alias("deepest_m"), F.min_by(F.when(cold, crossing), F.when(cold, F.col("d"))).alias("mixed_layer_m"))
    return casts.where(F.col("levels") >= 2)


# ---------------------------------------------------------------- decoded array files

ARRAY_TIME_VARS = ["TIME", "TIME_QC", "LATITUDE", "LONGITUDE", "POSITION_QC", "DC_REFERENCE"]
ARRAY_DEPTH_VARS = ["TEMP", "DEPH", "TEMP_QC"]
ARRAY_COLUMNS = ["TIME", "TIME_QC", "LATITUDE", "LONGITUDE", "POSITION_QC", "DC_REFERENCE", "TRAJECTORY", "DEPTH",
                 "DEPH", "TEMP", "TEMP_QC", "source_file"]


def from_arrays(arrays: DataFrame) -> DataFrame:
    """Flatten per-file arrays to time and depth rows, keep good flags, normalise identifiers."""
    flat = flatten_time_depth(arrays, ["source_file", "TRAJECTORY"], ARRAY_TIME_VARS, ARRAY_DEPTH_VARS,
                              times=(F.col("TIME_QC") == 1.0) & (F.col("POSITION_QC") == 1.0))
    out = flat.where(F.col("TEMP_QC") == 1.0).withColumns({
        "TIME": F.col("TIME").cast("timestamp_ntz"),
        "TRAJECTORY": F.trim(F.lower(F.col("TRAJECTORY"))),
        "DC_REFERENCE": F.trim(F.col("DC_REFERENCE")),
        "DEPTH": F.col("DEPTH").cast("int")})
    return out.select(*ARRAY_COLUMNS)


def depth_profile(flat: DataFrame) -> DataFrame:
    rows = flat.where(F.col("TEMP").isNotNull() & ~F.isnan("TEMP"))
    return rows.groupBy("source_file", "DEPTH").agg(F.count(F.lit(1)).alias("n"), F.avg("TEMP").alias("mean_temp"),
                                                     F.avg("DEPH").alias("mean_deph"))


# ---------------------------------------------------------------- jobs over stored tables

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.OCEAN_RAW)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean(_raw(spark, root))


def ocean_observations(spark, root):
    return _clean(spark, root)


def ocean_realtime_qc(spark, root):
    return realtime_qc(_raw(spark, root))


def ocean_mixed_layer(spark, root):
    return mixed_layer(_raw(spark, root))


def ocean_platform_ids(spark, root):
    return platform_ids(_raw(spark, root))


def ocean_platform_daily_stats(spark, root):
    return daily_stats(_clean(spark, root))


def ocean_platform_summary(spark, root):
    return platform_summary(_clean(spark, root))


def ocean_qc_report(spark, root):
    return qc_report(_raw(spark, root))


def ocean_duplicate_observations(spark, root):
    return duplicate_observations(_raw(spark, root))


def ocean_observation_upsert(spark, root, store=None):
    """Merge all observations into the table at ``store`` (a new one by default) and return it."""
    return merge_observations(_raw(spark, root), tables.read_table(spark, root, tables.LANDING_FILES),
                              store or scratch_folder(spark, "observations"))


def ocean_grid_daily_mean(spark, root):
    return grid_daily_mean(_clean(spark, root))


def ocean_platform_offsets(spark, root):
    return platform_offsets(_clean(spark, root))


def ocean_gap_filled_map(spark, root):
    return gap_filled_map(_clean(spark, root))


def ocean_track_distance(spark, root):
    return track_distance(_clean(spark, root))


def ocean_temperature_spikes(spark, root):
    return temperature_spikes(_raw(spark, root))


def ocean_track_segments(spark, root):
    return track_segments(_clean(spark, root))


def ocean_platform_count_approx(spark, root):
    return platform_count_approx(_clean(spark, root))


def ocean_temp_quantiles_approx(spark, root):
    return temp_quantiles_approx(_clean(spark, root))


def ocean_temp_anomaly(spark, root):
    return temp_anomaly(_clean(spark, root))


def ocean_late_files(spark, root):
    return late_files(_raw(spark, root), tables.read_table(spark, root, tables.LANDING_FILES))


def ocean_platform_colocation(spark, root):
    return platform_colocation(_clean(spark, root))


def ocean_arrays_depth_profile(spark, root):
    return depth_profile(from_arrays(tables.read_table(spark, root, tables.OCEAN_ARRAYS)))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

OBSERVATIONS_SQL = CLEAN_OBSERVATIONS

PLATFORM_IDS_SQL = f"""
SELECT TRAJECTORY AS raw_trajectory, {canonical('TRAJECTORY')} AS platform, count(*) AS row_count,
       count(DISTINCT source_file) AS files
FROM ocean_obs_raw GROUP BY TRAJECTORY
"""

DAILY_STATS_SQL = f"""
SELECT platform, CAST(TIME AS DATE) AS day, count(*) AS n, min(TEMP) AS min_temp, max(TEMP) AS max_temp,
       avg(TEMP) AS mean_temp
FROM ({CLEAN_TEMPERATURES}) GROUP BY platform, CAST(TIME AS DATE)
"""

GRID_DAILY_MEAN_SQL = f"""
SELECT CAST(TIME AS DATE) AS day, CAST(floor(LATITUDE) AS INTEGER) AS lat_cell,
       CAST(floor(LONGITUDE) AS INTEGER) AS lon_cell, count(*) AS n, count(DISTINCT platform) AS platforms,
       avg(TEMP) AS mean_temp
FROM ({CLEAN_TEMPERATURES})
WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180
GROUP BY 1, 2, 3
"""

TEMP_ANOMALY_SQL = f"""
SELECT platform, TIME, source_file, TEMP, day_mean, day_n, TEMP - day_mean AS anomaly FROM (
  SELECT platform, TIME, source_file, TEMP,
         avg(TEMP) OVER (PARTITION BY platform, CAST(TIME AS DATE)) AS day_mean,
         count(*) OVER (PARTITION BY platform, CAST(TIME AS DATE)) AS day_n
  FROM ({CLEAN_TEMPERATURES}))
"""

TRACK_SEGMENTS_SQL = f"""
WITH times AS (
  SELECT DISTINCT {canonical('TRAJECTORY')} AS platform, TIME FROM ({CLEAN_OBSERVATIONS}) WHERE TIME IS NOT NULL),
starts AS (
  SELECT platform, TIME,
         CASE WHEN lag(TIME) OVER w IS NULL OR TIME - lag(TIME) OVER w > INTERVAL 6 HOUR THEN 1 ELSE 0 END AS s
  FROM times WINDOW w AS (PARTITION BY platform ORDER BY TIME)),
numbered AS (
  SELECT platform, TIME, sum(s) OVER (PARTITION BY platform ORDER BY TIME) AS segment FROM starts)
SELECT platform, CAST(segment AS INTEGER) AS segment, min(TIME) AS start_time, max(TIME) AS end_time,
       count(*) AS times
FROM numbered GROUP BY platform, segment
"""

QC_REPORT_SQL = f"""
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE {good_flag('TIME_QC')} AND {good_flag('POSITION_QC')} AND {good_flag('TEMP_QC')}) AS passed,
       count(*) FILTER (WHERE NOT {good_flag('TIME_QC')}) AS time_qc_bad,
       count(*) FILTER (WHERE NOT {good_flag('POSITION_QC')}) AS position_qc_bad,
       count(*) FILTER (WHERE NOT {good_flag('TEMP_QC')}) AS temp_qc_bad,
       count(*) FILTER (WHERE {iso_time('TIME')} IS NULL) AS time_unparsed,
       count(*) FILTER (WHERE {lenient('TEMP')} IS NULL OR isnan({lenient('TEMP')})) AS temp_not_number,
       bool_or(DEPH_QC IS NOT NULL) AS has_deph_qc
FROM ocean_obs_raw GROUP BY source_file
"""

_INSIDE = "LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180"
CLEAN_OBSERVATIONS_WITH_DEPTH = CLEAN_OBSERVATIONS.replace("SELECT ", "SELECT DEPTH, ", 1)

PLATFORM_SUMMARY_SQL = f"""
SELECT {canonical('TRAJECTORY')} AS platform, count(*) AS row_count, count(DISTINCT source_file) AS files,
       min(TIME) AS first_time, max(TIME) AS last_time,
       min(LATITUDE) FILTER (WHERE {_INSIDE}) AS min_lat, max(LATITUDE) FILTER (WHERE {_INSIDE}) AS max_lat,
       min(LONGITUDE) FILTER (WHERE {_INSIDE}) AS min_lon, max(LONGITUDE) FILTER (WHERE {_INSIDE}) AS max_lon
FROM ({CLEAN_OBSERVATIONS}) GROUP BY 1
"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2 * {EARTH_RADIUS_KM} * asin(sqrt(least(greatest({a}, 0), 1))))"


TEMPERATURE_SPIKES_SQL = f"""
WITH per_time AS (
  SELECT {canonical('TRAJECTORY')} AS platform, TIME, avg(TEMP) AS temp
  FROM ({CLEAN_OBSERVATIONS_WITH_DEPTH}) WHERE DEPTH = '0' AND TIME IS NOT NULL AND TEMP BETWEEN -5 AND 45
  GROUP BY 1, 2),
seq AS (
  SELECT platform, TIME, temp, lag(TIME) OVER w AS prev_time, lag(temp) OVER w AS prev_temp
  FROM per_time WINDOW w AS (PARTITION BY platform ORDER BY TIME))
SELECT platform, TIME, prev_time, temp, prev_temp, temp - prev_temp AS jump FROM seq
WHERE prev_time IS NOT NULL AND TIME - prev_time <= INTERVAL 6 HOUR AND abs(temp - prev_temp) > 3.0
"""

TRACK_DISTANCE_SQL = f"""
WITH fixes AS (
  SELECT platform, TIME, min({{'la': LATITUDE, 'lo': LONGITUDE}}) AS p FROM (
    SELECT {canonical('TRAJECTORY')} AS platform, TIME, LATITUDE, LONGITUDE FROM ({CLEAN_OBSERVATIONS})
    WHERE TIME IS NOT NULL AND {_INSIDE}) GROUP BY 1, 2),
seq AS (
  SELECT platform, TIME, p.la AS la, p.lo AS lo, lag(p.la) OVER w AS pla, lag(p.lo) OVER w AS plo
  FROM fixes WINDOW w AS (PARTITION BY platform ORDER BY TIME))
SELECT platform, count(*) AS fixes, min(TIME) AS first_time, max(TIME) AS last_time,
       sum(CASE WHEN pla IS NULL THEN 0.0 ELSE {_haversine_sql('pla', 'plo', 'la', 'lo')} END) AS total_km
FROM seq GROUP BY platform
"""

COLOCATION_SQL = f"""
WITH RECURSIVE fixes AS (
  SELECT DISTINCT {canonical('TRAJECTORY')} AS platform, TIME, LATITUDE, LONGITUDE FROM ({CLEAN_OBSERVATIONS})
  WHERE TIME IS NOT NULL AND {_INSIDE}),
links AS (
  SELECT DISTINCT a.platform AS x, b.platform AS y FROM fixes a JOIN fixes b
    ON a.platform <> b.platform AND b.TIME BETWEEN a.TIME - INTERVAL 1 HOUR AND a.TIME + INTERVAL 1 HOUR
  WHERE {_haversine_sql('a.LATITUDE', 'a.LONGITUDE', 'b.LATITUDE', 'b.LONGITUDE')} <= 10.0),
reach(src, dst) AS (
  SELECT DISTINCT platform, platform FROM fixes
  UNION SELECT reach.src, links.y FROM reach JOIN links ON reach.dst = links.x),
groups AS (SELECT src AS platform, min(dst) AS group_id FROM reach GROUP BY src)
SELECT platform, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""

DUPLICATE_OBSERVATIONS_SQL = f"""
SELECT TRAJECTORY, DC_REFERENCE, DEPTH, TIME, count(*) AS copies, count(DISTINCT source_file) AS files
FROM ocean_obs_raw
GROUP BY {", ".join(RAW_COLUMNS)} HAVING count(*) > 1
"""

REALTIME_QC_SQL = f"""
WITH typed AS (
  SELECT source_file, {canonical('TRAJECTORY')} AS platform, DC_REFERENCE, DEPTH, {iso_time('TIME')} AS TIME,
         {lenient('TEMP')} AS TEMP, {lenient('LATITUDE')} AS lat, {lenient('LONGITUDE')} AS lon FROM ocean_obs_raw),
tested AS (
  SELECT *, CASE WHEN TIME IS NULL THEN 'time'
                 WHEN NOT coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) THEN 'position'
                 WHEN NOT coalesce(TEMP BETWEEN -2.5 AND 40, false) THEN 'range' END AS f FROM typed),
series AS (SELECT platform, DEPTH, TIME, avg(TEMP) AS v FROM tested WHERE f IS NULL GROUP BY ALL),
beside AS (SELECT *, lag(v) OVER w AS p, lead(v) OVER w AS n FROM series
           WINDOW w AS (PARTITION BY platform, DEPTH ORDER BY TIME)),
spikes AS (SELECT platform, DEPTH, TIME FROM beside WHERE abs(v - (p + n) / 2) - abs((n - p) / 2) > 6.000001)
SELECT source_file, platform, DC_REFERENCE, DEPTH, TIME, TEMP, failed, CASE WHEN failed IS NULL THEN 1 ELSE 4 END AS flag
FROM (SELECT t.*, coalesce(f, CASE WHEN s.TIME IS NOT NULL THEN 'spike' END) AS failed
      FROM tested t LEFT JOIN spikes s ON t.platform = s.platform AND t.DEPTH = s.DEPTH AND t.TIME = s.TIME)
"""

MIXED_LAYER_SQL = f"""
WITH rows AS (
  SELECT {canonical('trim(lower(TRAJECTORY))')} AS platform, {strip("regexp_replace(trim(DC_REFERENCE), '^b''(.*)''$', '" + chr(92) + "1')")} AS reference,
         {iso_time('TIME')} AS t, {lenient('DEPH')} AS d, {lenient('TEMP')} AS temp
  FROM ocean_obs_raw
  WHERE {good_flag('TIME_QC')} AND {good_flag('POSITION_QC')} AND {good_flag('TEMP_QC')}
    AND (DEPH_QC IS NULL OR {lenient('DEPH_QC')} IN (1, 7))),
levels AS (SELECT platform, reference, d, avg(temp) AS temp, min(t) AS t FROM rows
           WHERE temp BETWEEN -5 AND 45 AND d >= 0 AND NOT isnan(d) GROUP BY platform, reference, d),
casts AS (SELECT platform, reference, min(t) AS time, count(*) AS levels, arg_min(temp, d) AS surface_temp,
                 max(d) AS deepest_m FROM levels GROUP BY platform, reference HAVING count(*) >= 2),
cold AS (SELECT c.platform, c.reference, min(d) AS d FROM casts c JOIN levels l USING (platform, reference)
         WHERE surface_temp - temp >= 0.199999 GROUP BY ALL),
above AS (SELECT cold.platform, cold.reference, cold.d, max(l.d) AS d0 FROM cold JOIN levels l
          ON l.platform = cold.platform AND l.reference = cold.reference AND l.d < cold.d GROUP BY ALL)
SELECT c.*, a.d0 + (hi.temp - c.surface_temp + 0.2) / (hi.temp - lo.temp) * (a.d - a.d0) AS mixed_layer_m
FROM casts c LEFT JOIN above a USING (platform, reference)
LEFT JOIN levels hi ON hi.platform = a.platform AND hi.reference = a.reference AND hi.d = a.d0
LEFT JOIN levels lo ON lo.platform = a.platform AND lo.reference = a.reference AND lo.d = a.d
"""

GAP_FILLED_MAP_SQL = f"""
WITH cells AS (
  SELECT CAST(TIME AS DATE) AS day, CAST(least(floor(LATITUDE), 89) AS INTEGER) AS lat_cell,
         CAST(CASE WHEN LONGITUDE = 180 THEN -180 ELSE floor(LONGITUDE) END AS INTEGER) AS lon_cell, avg(TEMP) AS mean
  FROM ({CLEAN_TEMPERATURES})
  WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 GROUP BY 1, 2, 3),
grid AS (SELECT CAST(a.range AS INTEGER) AS lat, CAST(o.range AS INTEGER) AS lon FROM range(-90, 90) a, range(-180, 180) o),
near AS (
  SELECT day, lat, lon, mean, lat = lat_cell AND lon = lon_cell AS same,
         {_haversine_sql("lat_cell + 0.5", "lon_cell + 0.5", "lat + 0.5", "lon + 0.5")} AS km
  FROM cells JOIN grid ON lat BETWEEN lat_cell - 5 AND lat_cell + 5)
SELECT day, lat AS lat_cell, lon AS lon_cell, bool_or(same) AS observed,
       CASE WHEN bool_or(same) THEN max(mean) FILTER (WHERE same)
            ELSE sum(mean / (km * km)) FILTER (WHERE NOT same) / sum(1 / (km * km)) FILTER (WHERE NOT same) END AS temp,
       CASE WHEN bool_or(same) THEN 1 ELSE count(*) END AS sources, min(km) AS nearest_km
FROM near WHERE km <= {FILL_RADIUS_KM} GROUP BY 1, 2, 3
"""
