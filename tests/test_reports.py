"""Reports on a few made-up rows each, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows
from tidewater.plans import aquaculture as aq
from tidewater.plans import fishery, ocean

TONNES = aq.TONNES
WIDE = ("country_name_en string, species_name_en string, area_name_en string, environment_name_en string, "
        "unit_name string, y2001 string, y2001_flag string, y2000 string, y2000_flag string, source_file string")
SERIES = ("Peru", "carp", "lake", "Marine", TONNES)


@pytest.fixture(scope="module")
def wide(spark):
    return spark.createDataFrame([
        (*SERIES, "10", "A", "4", "A", "old.csv"),
        (*SERIES, "12", "E", "4", "A", "new.csv"),
        (*SERIES, "11", "E", None, "A", "new.csv"),
        ("peru ", "carp", "lake", "Marine", None, "x", "A", "7", None, "new.csv"),
    ], WIDE)


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame([("old.csv", dt.datetime(2025, 1, 1)), ("new.csv", dt.datetime(2025, 2, 1))],
                                 "path string, modification_time timestamp_ntz")


def test_validation_counts_rejected_cells(wide):
    columns = ["source_file", "row_count", "bad_values", "unflagged_values", "orphan_flags", "years_present", "null_units"]
    assert_same_rows(aq.validation(wide).select(columns).collect(),
                     [("old.csv", 1, 0, 0, 0, 2, 0), ("new.csv", 3, 1, 1, 1, 2, 1)])


def test_newest_figures_and_their_revisions(wide, listing):
    assert_same_rows(aq.long_upsert(wide, listing).collect(),
                     [(*SERIES, 2001, 12.0, "E", "new.csv"), (*SERIES, 2000, 4.0, "A", "new.csv")])
    assert_same_rows(aq.revisions(wide, listing).collect(),
                     [(*SERIES, 2001, "new.csv", 12.0, "E", "old.csv", 10.0, "A", 0.2)])


def test_series_coverage_and_estimates(wide):
    assert_same_rows(aq.series_coverage(wide).collect(), [(*SERIES, 2000, 2001, 2, 0, 2)])
    assert_same_rows(aq.distinct_series_approx(wide).collect(), [(2000, 1), (2001, 1)])
    assert_same_rows(aq.median_value_approx(wide).collect(), [(2000, 2, 4.0), (2001, 3, 11.0)])


def test_country_names_match_exactly_or_normalised(spark, wide):
    countries = spark.createDataFrame([(604, "Peru", "PER"), (152, "Chile", "CHL")],
                                      "country_code long, name_en string, iso3 string")
    assert_same_rows(aq.country_match(wide, countries).collect(),
                     [("Peru", "exact", 604, "PER", 3), ("peru ", "normalized", 604, "PER", 1)])
    farmed = spark.createDataFrame([("Peru", "PER", "2000", "16"), ("Peru", "PER", "2001", "n/a")],
                                   "Entity string, Code string, Year string, er_fsh_aqua_mt string")
    assert_same_rows(aq.versus_indicator(wide, countries, farmed).collect(), [("PER", 2000, 8.0, 16.0, 0.5)])


def test_trend_is_a_straight_line(spark):
    totals = spark.createDataFrame([("Peru", 2000 + x, 5.0 + 2 * x) for x in range(6)] + [("Chile", 2001, 1.0)],
                                   "country string, year int, total_tonnes double")
    assert_same_rows(aq.trend_forecast(totals).collect(), [("Peru", 6, 2.0, 5.0, 53.0, 1.0)])


@pytest.fixture(scope="module")
def frames(spark):
    rows = {
        fishery.FARMED: [("Peru", "PER", "2000", "1"), ("Peru", "PER", "2000", "2"), ("Peru", "PER", "2003", "3")],
        fishery.CAPTURE: [("Peru", "PER", "2000", "3"), ("Peru", "PER", "2000", "3"), ("World", None, "2000", None)],
        fishery.SUPPLY: [("Peru", "PER", "2000", "10"), ("Peru", "PER", "2003", "16"), ("Peru", "PER", "2004", "n/a")],
        fishery.PRODUCTION: [("Peru", "PER", "2000", "100"), ("Peru", "PER", "2002", "400"), ("Peru", "PER", "2004", "0")],
    }
    return {table: spark.createDataFrame(rows[name], f"Entity string, Code string, Year string, {name} string")
            for table, _, name in fishery.INDICATORS}


def test_indicator_keys(frames):
    coverage = {tuple(r[:3]): tuple(r[3:]) for r in fishery.coverage(frames).collect()}
    assert coverage[("Peru", "PER", "2000")] == (True, True, True, True, 4)
    assert coverage[("World", None, "2000")] == (False, True, False, False, 1)
    tables = [table for table, _, _ in fishery.INDICATORS]
    assert_same_rows(fishery.key_conflicts(frames).collect(), [
        (tables[0], "Peru", "PER", "2000", 2, 2, True), (tables[1], "Peru", "PER", "2000", 2, 1, False)])
    gaps = {(r["table_name"], r["missing_year"]) for r in fishery.year_gaps(frames).collect()}
    assert gaps == {(tables[0], 2001), (tables[0], 2002), (tables[2], 2001), (tables[2], 2002),
                    (tables[3], 2001), (tables[3], 2003)}
    stacked = fishery.long_union(frames)
    assert stacked.count() == 12 and stacked.where("value IS NULL").count() == 2


def test_growth_and_filled_years(frames):
    supply, production = list(frames.values())[2:]
    assert_same_rows(fishery.growth_cagr(production).collect(), [("Peru", "PER", 2000, 2002, 100.0, 400.0, 1.0)])
    assert_same_rows(fishery.interpolated_supply(supply).collect(), [
        ("Peru", "PER", 2000, 10.0, False), ("Peru", "PER", 2001, 12.0, True), ("Peru", "PER", 2002, 14.0, True),
        ("Peru", "PER", 2003, 16.0, False)])


def test_panel_shares_and_ranks(spark):
    panel = spark.createDataFrame([("Peru", "PER", 2000, 1.0, 3.0, 9.0), ("Chile", "CHL", 2000, 0.0, 0.0, 9.0),
                                   ("Cuba", "CUB", 2000, 1.0, 1.0, 4.0)],
                                  f"Entity string, Code string, Year int, {fishery.FARMED} double, "
                                  f"{fishery.CAPTURE} double, {fishery.SUPPLY} double")
    assert {r["Entity"]: r["farmed_share"] for r in fishery.aquaculture_share(panel).collect()} == {
        "Peru": 0.25, "Chile": None, "Cuba": 0.5}
    assert {r["Entity"]: r["rank"] for r in fishery.consumption_rank(panel).collect()} == {"Peru": 1, "Chile": 1, "Cuba": 2}


def _observation(time, temp, file, depth="0", latitude="5", reference="r1"):
    return time, depth, "1", latitude, "7", "1", reference, "b'P1  '", "0", None, temp, "1.0", file


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([
        _observation("2025-01-03 00:00:00", "20", "old.csv"), _observation("2025-01-02 00:00:00", "21", "new.csv"),
        _observation("2025-01-02 00:00:00", "22", "new.csv", depth="1", latitude="15"),
    ], ", ".join(f"{c} string" for c in [*ocean.RAW_COLUMNS, "source_file"]))


def test_files_that_arrive_late(raw, listing):
    assert {r["source_file"]: r["late"] for r in ocean.late_files(raw, listing).collect()} == {"old.csv": False, "new.csv": True}


def test_newest_observation_of_each_depth(raw, listing):
    got = ocean.observation_upsert(raw, listing).select("platform", "reference", "depth", "TEMP", "source_file")
    assert_same_rows(got.collect(), [("p1", "r1", 0, 21.0, "new.csv"), ("p1", "r1", 1, 22.0, "new.csv")])


def test_observations_are_dealt_to_tasks_before_they_are_sorted(raw, listing):
    plan = ocean.observation_upsert(raw, listing)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan  # the deepest steps come last
    assert plan.rindex("SortAggregate") < plan.index("REBALANCE_PARTITIONS_BY_COL")


def test_approximate_ocean_reports(raw):
    rows = ocean.clean(raw)
    assert_same_rows(ocean.platform_count_approx(rows).collect(), [(dt.date(2025, 1, 2), 1), (dt.date(2025, 1, 3), 1)])
    assert_same_rows(ocean.temp_quantiles_approx(rows).collect(), [(0, 2, 20.0, 20.0, 21.0), (10, 1, 22.0, 22.0, 22.0)])


def test_a_single_jump_is_a_spike(spark):
    times = [f"2025-01-02 0{hour}:00:00" for hour in range(5)]
    rows = [_observation(t, temp, "f") for t, temp in zip(times, ["20", "20", "29", "20", "99"])]
    raw = spark.createDataFrame([*rows, _observation("never", "20", "f"), _observation(times[0], "20", "f", latitude="95")],
                                ", ".join(f"{c} string" for c in [*ocean.RAW_COLUMNS, "source_file"]))
    got = [(str(r["TIME"]), r["failed"], r["flag"]) for r in ocean.realtime_qc(raw).collect()]
    want = [(times[0], None, 1), (times[1], None, 1), (times[2], "spike", 4), (times[3], None, 1),
            (times[4], "range", 4), ("None", "time", 4), (times[0], "position", 4)]
    assert sorted(got, key=str) == sorted(want, key=str)
