"""Forecast page parsing and the text field rules, on built pages."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from conftest import assert_same_rows
from tidewater.plans import bulletin
from tidewater.sources.html import PAGES_AT_ONCE, item_batches, parse_items

# Made-up forecast pages: a navigation list, an item without a location block,
# nested bold text, blank and tab-padded lines, and text off the usual patterns.
PAGE = """<html><body><ul class="nav"><li>Home</li><li>News</li></ul>
<div class="grp-list-item"><ul class="uk-list">
<li><div class="text-weather-location"><a href="#">Vịnh Bắc Bộ</a>
<p>Có mưa rào và dông, có lốc xoáy, gió giật cấp 6-7<br>Tầm nhìn xa: Trên 10km, giảm xuống 4-10km trong mưa<br>\tGió Đông Bắc cấp 5. Sóng cao 1,0 - 2,0m <b>mạnh</b></p></div></li>
<li><p>no location block</p></li>
<li><div class="text-weather-location"><a>Huế</a><p> <br>có mưa, tầm nhìn trên 10 km<br>Phía Tây cấp 8 - 9, sóng cao 3m</p></div></li>
<li><div class="text-weather-location"><a> Cà Mau </a><p>Không mưa<br>Trên 10km<br>Phía Tây cấp 8 - 9, Sóng cao 3m</p></div></li>
</ul></div></body></html>"""

SCHEMA = "page_id long, url string, snapshot_date date, fetched_at timestamp_ntz, status int, html string"


def _pages(spark):
    day = dt.date(2025, 4, 1)
    rows = [
        (1, "u", day, dt.datetime(2025, 4, 1, 6), 200, PAGE),
        (2, "u", day, dt.datetime(2025, 4, 1, 5), 200, PAGE.replace("Vịnh Bắc Bộ", "Old")),
        (3, "u", dt.date(2025, 4, 2), dt.datetime(2025, 4, 2, 6), 503, ""),
        (4, "u", dt.date(2025, 4, 3), dt.datetime(2025, 4, 4, 6), 200, "<html></html>"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_items_take_direct_text_and_skip_navigation(spark):
    got = bulletin.items(_pages(spark).where("page_id = 1")).collect()
    assert [(r["item_index"], r["area"]) for r in got] == [(0, "Vịnh Bắc Bộ"), (1, None), (2, "Huế"), (3, " Cà Mau ")]
    assert "mạnh" not in " ".join(got[0]["raw_lines"])


def test_records_follow_the_literal_rules(spark):
    recs = bulletin.records(_pages(spark)).collect()
    assert {r["page_id"] for r in recs} == {1}
    cols = ["item_index", "area"] + bulletin.FIELDS
    got = [tuple(r[c] for c in cols) for r in recs]
    assert_same_rows(got, [
        (0, "Vịnh Bắc Bộ", "Có", "Có", "Không", "6-7", "10", "4-10", "Đông Bắc", "5", "1,0 - 2,0"),
        (1, None, "Không", "Không", "Không", "", "", "", "", "", ""),
        # A blank first line shifts the others up, so L2 is missing.
        (2, "Huế", "Không", "Không", "Không", "", "", "", "", "", ""),
        (3, " Cà Mau ", "Không", "Không", "Không", "", "10", "", "Phía Tây", "8", ""),
    ])


def test_crawl_failures_name_each_reason(spark):
    reasons = {(r["page_id"], r["reason"]) for r in bulletin.crawl_failures(_pages(spark)).collect()}
    assert reasons == {(2, "superseded"), (3, "http_error"), (4, "no_items"), (4, "late")}


def _forecast_days(spark, winds):
    """Made-up pages of one area, one a day, that differ in their wind level."""
    page = ('<div class="grp-list-item"><ul class="uk-list"><li><div class="text-weather-location"><a>Huế</a>'
            "<p>{rain}<br>Tầm nhìn xa: Trên 10km<br>Gió Đông Bắc cấp {wind}. Sóng cao 1,0 - {wave}m</p></div></li></ul></div>")
    rows = []
    for i, (day, wind, wave) in enumerate(winds):
        at = dt.datetime(2025, 4, day, 6)
        rain = "Có mưa" if day % 2 else "Không"
        rows.append((i, "u", at.date(), at, 200, page.format(rain=rain, wind=wind, wave=wave)))
    return spark.createDataFrame(rows, SCHEMA)


def test_area_reports_follow_the_days(spark):
    pages = _forecast_days(spark, [(1, "4", "1,5"), (2, "6-7", "1,5"), (3, "5", "2,0"), (5, "6", "1,5"), (6, "6", "1,5")])
    day = lambda n: dt.date(2025, 4, n)
    assert_same_rows(bulletin.danger_spells(pages).select("area_key", "start_date", "end_date", "days", "max_force", "max_wave").collect(),
                     [("Huế", day(2), day(3), 2, 7.0, 2.0), ("Huế", day(5), day(6), 2, 6.0, 1.5)])
    assert_same_rows(bulletin.wind_changes(pages).collect(), [
        ("Huế", day(2), day(1), "6-7", "4"), ("Huế", day(3), day(2), "5", "6-7"), ("Huế", day(5), day(3), "6", "5")])
    assert_same_rows(bulletin.area_history(pages).collect(), [("Huế", 5, 3, 0, day(1), day(6))])
    latest = bulletin.latest_per_area(pages).collect()
    assert [(r["area_key"], r["snapshot_date"], r["page_id"], r["wind_level"]) for r in latest] == [("Huế", day(6), 4, "6")]
    ranges = {r["page_id"]: (r["wind_low"], r["wind_high"], r["wave_low"], r["wave_high"], r["visibility_km"], r["gust_low"])
              for r in bulletin.numeric_ranges(pages).collect()}
    assert ranges[1] == (6.0, 7.0, 1.0, 1.5, 10.0, None)


def test_snapshot_file_names(spark):
    from pyspark.sql import functions as F
    from tidewater.functions import snapshot_name
    df = spark.createDataFrame([(dt.date(2025, 4, 1),), (dt.date(2024, 12, 31),)], "d date")
    assert [r[0] for r in df.select(snapshot_name(F.col("d"))).collect()] == ["data_01_04_2025.csv", "data_31_12_2024.csv"]


def test_items_are_given_out_after_a_few_pages():
    n = 2 * PAGES_AT_ONCE + 1
    pages = pa.RecordBatch.from_pydict({
        "page_id": list(range(n)), "snapshot_date": [dt.date(2025, 4, 1)] * n, "html": [PAGE] * n})
    given = list(item_batches([pages], parse_items))
    assert [len(set(b["page_id"].to_pylist())) for b in given] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 1]
    assert sum(b.num_rows for b in given) == n * len(parse_items(PAGE))
