"""Tables replaced as a whole: merges, replays and failing writers."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows
from tidewater.plans import ocean

COLUMNS = ", ".join(f"{c} string" for c in [*ocean.RAW_COLUMNS, "source_file"])


def _raw(spark, file, *observations):
    return spark.createDataFrame([("2025-01-02", depth, "1", "5", "7", "1", "r1", "P1", "0", None, temp, "1", file)
                                  for depth, temp in observations], COLUMNS)


def test_newer_files_update_and_insert_and_replays_change_nothing(spark, tmp_path):
    listing = spark.createDataFrame([("a", dt.datetime(2025, 1, 1)), ("b", dt.datetime(2025, 1, 2))],
                                    "path string, modification_time timestamp_ntz")
    old, new = _raw(spark, "a", ("0", "10"), ("1", "11")), _raw(spark, "b", ("1", "21"), ("2", "22"))
    store = str(tmp_path / "store")
    want = [(0, 10.0, "a"), (1, 21.0, "b"), (2, 22.0, "b")]
    ocean.merge_observations(old, listing, store)
    for batch in (new, new, old):
        held = ocean.merge_observations(batch, listing, store).select("depth", "TEMP", "source_file")
        assert_same_rows(held.collect(), want)
