"""Scheduled refreshes: results written as files and loaded into their collections.

A refresh computes and checks all its rows first. Invalid or empty input raises an
error and leaves the files and documents of the last refresh as they were.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.plans import aquaculture, bulletin, fishery
from tidewater.session import scratch_folder, stored
from tidewater.sinks.csv import (EmptyInputError, csv_write, csv_write_by_key, read_snapshots, require_rows,
                                 snapshot_write)
from tidewater.sinks.documents import document_load, stored_documents

AQUACULTURE_COLLECTION = "data_fao_long"
PANEL_COLLECTION = "san_luong_thuy_san"
BULLETIN_COLLECTION = "data_weather_ocean_vn"
BULLETIN_FIELDS = ["area", *bulletin.FIELDS]


def refresh_statistics(long_rows: DataFrame, panel: DataFrame, output: str) -> None:
    """Replace the CSV files and collections of the aquaculture series and the fishery panel under ``output``."""
    long_rows, panel = stored(long_rows, "aquaculture-long"), stored(panel, "fishery-panel")
    require_rows(long_rows)
    require_rows(panel)
    ordered = panel.orderBy("Entity", "_year_text").drop("_year_text")
    csv_write_by_key(long_rows, f"{output}/files/aquaculture", "year")
    csv_write(ordered, f"{output}/files/fishery_panel", single_file=True)
    document_load(long_rows, f"{output}/collections", AQUACULTURE_COLLECTION, replace=True)
    document_load(panel.drop("_year_text"), f"{output}/collections", PANEL_COLLECTION, replace=True)


def collection_refresh(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Refresh both statistics collections and return the documents they hold."""
    out = output or scratch_folder(spark, "statistics")
    panel = fishery.panel(list(fishery.read_indicators(spark, root).values()))
    refresh_statistics(aquaculture.aquaculture_long(spark, root), panel, out)
    held = [stored_documents(spark, f"{out}/collections", name) for name in (AQUACULTURE_COLLECTION, PANEL_COLLECTION)]
    return held[0].unionByName(held[1])


def refresh_bulletins(records: DataFrame, output: str) -> None:
    """Write each day's records to its dated file and collection; days without records keep what they have."""
    days = stored(records.select("snapshot_date", *BULLETIN_FIELDS), "bulletins")
    snapshot_write(days, f"{output}/files")
    document_load(days, f"{output}/collections", BULLETIN_COLLECTION, unit_col="snapshot_date")


def load_bulletin_day(pages: DataFrame, day: date, output: str) -> None:
    """Write and load one forecast day; if all its pages failed, raise and keep what the day had."""
    of_day = pages.where(F.col("snapshot_date") == F.lit(day))
    require_rows(of_day)
    if bulletin.failed_days(of_day).head(1):
        raise EmptyInputError(f"every page of {day} failed; earlier output is left in place")
    refresh_bulletins(bulletin.records(of_day), output)


def bulletin_snapshot_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write and load all forecast days and return the rows of the dated files."""
    out = output or scratch_folder(spark, "bulletins")
    refresh_bulletins(bulletin.records(tables.read_table(spark, root, tables.BULLETIN_PAGES)), out)
    return read_snapshots(spark, f"{out}/files", BULLETIN_FIELDS)
