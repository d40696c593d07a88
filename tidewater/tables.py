"""Access to the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables the jobs read, by name.
AQUACULTURE_WIDE = "aquaculture_wide"
COUNTRY_NAMES = "country_names"
FARMED_FISH = "farmed_fish_output"
CAPTURE_FISH = "capture_fish_output"
SEAFOOD_SUPPLY = "seafood_supply"
SEAFOOD_OUTPUT = "seafood_output"
OCEAN_RAW = "ocean_obs_raw"
OCEAN_ARRAYS = "ocean_obs_arrays"
OCEAN_REVIEWED = "ocean_obs_reviewed"
BULLETIN_PAGES = "bulletin_pages"
LANDING_FILES = "landing_files"
FILE_LEDGER = "file_ledger"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
