"""Refresh jobs: dated files, replaced collections and what a rerun or bad input leaves."""

from __future__ import annotations

import json

import pytest

from conftest import assert_same_rows
from tidewater.plans import aquaculture, bulletin, fishery, refresh


def _documents(df):
    return sorted((r["collection"], json.dumps(json.loads(r["doc"]), sort_keys=True)) for r in df.collect())


def test_a_second_refresh_leaves_the_same_documents(spark, small_dir, tmp_path):
    first = _documents(refresh.collection_refresh(spark, small_dir, str(tmp_path)))
    assert _documents(refresh.collection_refresh(spark, small_dir, str(tmp_path))) == first
    expected = aquaculture.aquaculture_long(spark, small_dir).count() + fishery.fishery_panel(spark, small_dir).count()
    assert len(first) == expected
    assert len(list((tmp_path / "files" / "fishery_panel").glob("part-*.csv"))) == 1


def test_dated_files_hold_their_days_records(spark, tmp_path):
    fields = "snapshot_date date, " + ", ".join(f"{c} string" for c in refresh.BULLETIN_FIELDS)
    # Made-up records with spaces, quotes, commas, line breaks and accents.
    rows = [("2025-04-01", ' Vịnh, "Bắc"\nBộ ', "Có", "Không", "Không", "6-7", "10", "", "Đông", "4", "1,0 - 2,0"),
            ("2025-04-01", None, "Có", "Không", "Không", "", "", "", "", "", ""),
            ("2025-04-02", "Huế", "Không", "Không", "Không", "", "10", "", "Tây", "5", "")]
    day = spark.createDataFrame(rows, fields.replace("date date", "date string")).selectExpr(
        "CAST(snapshot_date AS date) AS snapshot_date", *refresh.BULLETIN_FIELDS)
    refresh.refresh_bulletins(day, str(tmp_path))
    refresh.refresh_bulletins(day.where("snapshot_date = '2025-04-02'"), str(tmp_path))
    names = sorted(p.name for p in (tmp_path / "files").iterdir() if not p.name.startswith("."))
    assert names == ["data_01_04_2025.csv", "data_02_04_2025.csv"]
    got = refresh.read_snapshots(spark, f"{tmp_path}/files", refresh.BULLETIN_FIELDS).collect()
    assert_same_rows([(r["file_name"], str(r["snapshot_date"]), *r[2:]) for r in got],
                     [(f"data_{d[8:]}_{d[5:7]}_{d[:4]}.csv", d, *[x or None for x in rest]) for d, *rest in rows])
    assert refresh.stored_documents(spark, f"{tmp_path}/collections", refresh.BULLETIN_COLLECTION).count() == 3


def test_dated_files_of_stored_pages(spark, small_dir, tmp_path):
    files = refresh.bulletin_snapshot_files(spark, small_dir, str(tmp_path))
    assert files.count() == bulletin.marine_bulletin(spark, small_dir).count()
