"""Ocean observation cleaning and platform analytics, against reference SQL and built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, compare_with_sql, duck_for
from tidewater.operators.sequence import with_previous
from tidewater.plans import ocean


@pytest.mark.parametrize("job, sql", [
    (ocean.ocean_observations, ocean.OBSERVATIONS_SQL),
    (ocean.ocean_platform_ids, ocean.PLATFORM_IDS_SQL),
    (ocean.ocean_platform_daily_stats, ocean.DAILY_STATS_SQL),
    (ocean.ocean_grid_daily_mean, ocean.GRID_DAILY_MEAN_SQL),
    (ocean.ocean_temp_anomaly, ocean.TEMP_ANOMALY_SQL),
    (ocean.ocean_gap_filled_map, ocean.GAP_FILLED_MAP_SQL),
    (ocean.ocean_track_segments, ocean.TRACK_SEGMENTS_SQL),
    (ocean.ocean_qc_report, ocean.QC_REPORT_SQL),
    (ocean.ocean_platform_summary, ocean.PLATFORM_SUMMARY_SQL),
    (ocean.ocean_temperature_spikes, ocean.TEMPERATURE_SPIKES_SQL),
    (ocean.ocean_track_distance, ocean.TRACK_DISTANCE_SQL),
    (ocean.ocean_duplicate_observations, ocean.DUPLICATE_OBSERVATIONS_SQL),
    (ocean.ocean_realtime_qc, ocean.REALTIME_QC_SQL),
    (ocean.ocean_mixed_layer, ocean.MIXED_LAYER_SQL),
])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    compare_with_sql(job(spark, tables_dir), duck, sql)


def test_colocation_matches_pairwise_search(spark, small_dir):
    con = duck_for(small_dir)
    compare_with_sql(ocean.ocean_platform_colocation(spark, small_dir), con, ocean.COLOCATION_SQL)


RAW_SCHEMA = ", ".join(f"{c} string" for c in ocean.RAW_COLUMNS + ["source_file"])


def _raw(spark, rows):
    full = [dict(zip(ocean.RAW_COLUMNS + ["source_file"], [None] * 13), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in ocean.RAW_COLUMNS + ["source_file"]) for r in full], RAW_SCHEMA)


def _obs(**kw):
    base = {"TIME": "2025-04-01 00:00:00", "DEPTH": "0", "TIME_QC": "1", "LATITUDE": "10.0", "LONGITUDE": "20.0",
            "POSITION_QC": "1.0", "DC_REFERENCE": " ref ", "TRAJECTORY": "P1", "DEPH": "0.5", "TEMP": "20.0",
            "TEMP_QC": "1.0", "source_file": "/a/f1.csv"}
    base.update(kw)
    return base


def test_anomalies_are_found_without_sorting_the_observations(spark):
    rows = ocean.clean(_raw(spark, [_obs(), _obs(TEMP="22.0"), _obs(TIME="2025-04-02", TEMP="5.0")]))
    got = ocean.temp_anomaly(rows)
    assert sorted((r["anomaly"], r["day_n"]) for r in got.collect()) == [(-1.0, 2), (0.0, 1), (1.0, 2)]
    assert "Sort" not in got._jdf.queryExecution().executedPlan().toString()


def test_cleaning_rules(spark):
    # Made-up raw rows: bad flags, bytes-literal identifiers, date-only and bad times, junk numbers.
    rows = [
        _obs(),
        _obs(TIME="2025-04-02", TRAJECTORY="b'P1   '", TEMP="NaN"),
        _obs(TIME="never", TEMP="bad", DEPH_QC="7.0"),
        _obs(TIME_QC="2.0"),
        _obs(POSITION_QC=None),
        _obs(TEMP_QC="x"),
        _obs(TEMP_QC=" 1 ", LATITUDE="99999.0"),
    ]
    got = ocean.clean(_raw(spark, rows)).collect()
    assert len(got) == 4
    by_time = sorted(got, key=lambda r: (r["TIME"] is None, r["TIME"] or dt.datetime.min))
    assert by_time[0]["TIME"] == dt.datetime(2025, 4, 1)
    assert {r["TRAJECTORY"] for r in got} == {"p1", "b'p1   '"}
    assert {r["DC_REFERENCE"] for r in got} == {"ref"}
    assert any(r["TIME"] is None and r["TEMP"] is None and r["DEPH_QC"] == 7.0 for r in got)
    assert any(r["LATITUDE"] == 99999.0 for r in got)


def test_platform_variants_share_one_code(spark):
    rows = [_obs(TRAJECTORY=t) for t in ["b'3390000012      '", " 3390000012", "3390000012 ", "B'3390000012'"]]
    ids = ocean.platform_ids(_raw(spark, rows)).collect()
    assert {r["platform"] for r in ids} == {"3390000012"}


def test_previous_row_across_time_buckets_matches_a_plain_window(spark, tables_dir):
    from pyspark.sql import Window
    fixes = ocean.track_fixes(ocean.ocean_observations(spark, tables_dir))
    split = with_previous(fixes, ["platform"], "TIME", ["LATITUDE"], bucket_seconds=86400)
    w = Window.partitionBy("platform").orderBy("TIME")
    plain = fixes.select("platform", "TIME", "LATITUDE", F.lag("TIME").over(w).alias("prev_TIME"),
                         F.lag("LATITUDE").over(w).alias("prev_LATITUDE"))
    cols = ["platform", "TIME", "LATITUDE", "prev_TIME", "prev_LATITUDE"]
    assert_same_rows(split.select(*cols).collect(), plain.select(*cols).collect())


def test_colocation_links_chains_and_keeps_loners(spark):
    # Made-up fixes: P1 meets P2 within 10 km and an hour, P2 meets P3 later, P4 stays apart.
    rows = [
        _obs(TRAJECTORY="P1", TIME="2025-04-01 00:00:00", LATITUDE="10.0", LONGITUDE="20.0"),
        _obs(TRAJECTORY="P2", TIME="2025-04-01 00:50:00", LATITUDE="10.05", LONGITUDE="20.0"),
        _obs(TRAJECTORY="P2", TIME="2025-04-03 00:00:00", LATITUDE="-30.0", LONGITUDE="179.99"),
        _obs(TRAJECTORY="P3", TIME="2025-04-03 00:30:00", LATITUDE="-30.0", LONGITUDE="-179.99"),
        _obs(TRAJECTORY="P4", TIME="2025-04-01 00:00:00", LATITUDE="10.2", LONGITUDE="20.0"),
        _obs(TRAJECTORY="P5", TIME="2025-04-01 03:00:00", LATITUDE="10.0", LONGITUDE="20.0"),
    ]
    got = ocean.platform_colocation(ocean.clean(_raw(spark, rows))).collect()
    assert_same_rows(got, [("p1", "p1", 3), ("p2", "p1", 3), ("p3", "p1", 3), ("p4", "p4", 1), ("p5", "p5", 1)])


def test_colocation_search_copies_few_fixes(spark):
    # Made-up fixes of 400 platforms far apart.
    rows = [_obs(TRAJECTORY=f"P{i}", TIME="2025-04-01 00:00:00", LATITUDE=str(i % 20 * 8 - 80), LONGITUDE=str(i // 20 * 17 - 170))
            for i in range(400)]
    own, reached = ocean.search_cells(ocean.position_fixes(ocean.clean(_raw(spark, rows))), 10.0, 3600)
    assert own.count() == 400
    assert 400 <= reached.count() < 10 * 400


def test_duplicates_are_counted_with_one_shuffle(spark):
    rows = [_obs(source_file="a"), _obs(source_file="a"), _obs(source_file="b"), _obs(TRAJECTORY="other")]
    found = ocean.duplicate_observations(_raw(spark, rows))
    assert [(r["copies"], r["files"]) for r in found.collect()] == [(3, 2)]
    planned = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert planned.count("Exchange hashpartitioning") == 1


def test_arrays_flatten_one_row_per_time_and_depth(spark):
    schema = ("source_file string, TRAJECTORY string, DC_REFERENCE array<string>, TIME array<timestamp_ntz>, "
              "TIME_QC array<double>, LATITUDE array<double>, LONGITUDE array<double>, POSITION_QC array<double>, "
              "DEPH array<array<double>>, TEMP array<array<double>>, TEMP_QC array<array<double>>")
    t0, t1 = dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 1, 1)
    row = ("f.nc", "P1  ", ["r1 ", "r2 "], [t0, t1], [1.0, 1.0], [1.0, 2.0], [3.0, 4.0], [1.0, 1.0],
           [[0.0, 5.0], [0.0]], [[10.0, float("nan")], [11.0]], [[1.0, 1.0], [1.0]])
    flat = ocean.from_arrays(spark.createDataFrame([row], schema)).collect()
    assert len(flat) == 3
    assert {(r["DEPTH"], r["TEMP"] if r["TEMP"] == r["TEMP"] else "nan") for r in flat} == {(0, 10.0), (1, "nan"), (0, 11.0)}
    assert {r["TRAJECTORY"] for r in flat} == {"p1"}
