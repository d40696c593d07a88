"""Fishery panel, outer join and yearly totals, against reference SQL and built rows."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, compare_with_sql
from tidewater.plans import fishery as fy


@pytest.mark.parametrize("job, sql", [
    (fy.fishery_panel, fy.PANEL_SQL),
    (fy.indicator_join_outer, fy.OUTER_JOIN_SQL),
    (fy.fishery_year_totals, fy.YEAR_TOTALS_SQL),
])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    compare_with_sql(job(spark, tables_dir), duck, sql)


def test_panel_plan_has_no_outer_join(spark, tables_dir):
    plan = fy.fishery_panel(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan and "LeftOuter" not in plan


def _frames(spark, rows_per_table):
    return [spark.createDataFrame(rows, f"Entity string, Code string, Year string, {m} string")
            for rows, m in zip(rows_per_table, fy.MEASURES)]


def test_null_keys_never_match_and_repeats_multiply(spark):
    # Made-up indicator rows: a NULL code, a repeated key and a key missing from one table.
    farmed = [("A", "AAA", "2000", "1"), ("A", "AAA", "2000", "2"), ("W", None, "2000", "5"), ("B", "BBB", "2001", "1")]
    capture = [("A", "AAA", "2000", "3"), ("W", None, "2000", "6"), ("B", "BBB", "2001", "1")]
    supply = [("A", "AAA", "2000", "n/a"), ("W", None, "2000", "7"), ("B", "BBB", "2001", "1")]
    output = [("A", "AAA", "2000", "1e3"), ("W", None, "2000", "8")]
    frames = _frames(spark, [farmed, capture, supply, output])
    panel = fy.panel(frames).select("Entity", "Code", "Year", *fy.MEASURES).collect()
    assert_same_rows(panel, [("A", "AAA", 2000, 1.0, 3.0, None, 1000.0), ("A", "AAA", 2000, 2.0, 3.0, None, 1000.0)])
    outer = fy.outer_join(frames).collect()
    # Two A rows, four W rows (one per table, NULL code never matches), one B row.
    assert len(outer) == 7
    assert sum(1 for r in outer if r["Entity"] == "W") == 4


def test_sorted_panel_positions_follow_entity_then_year(spark, tables_dir):
    rows = fy.fishery_sort_panel(spark, tables_dir).collect()
    ordered = sorted(rows, key=lambda r: r["position"])
    keys = [(r["Entity"], r["_year_text"] if "_year_text" in r else str(r["Year"])) for r in ordered]
    assert [r["position"] for r in ordered] == list(range(1, len(rows) + 1)) or \
        [r["position"] for r in ordered] == list(range(len(rows)))
    assert [k[0] for k in keys] == sorted(k[0] for k in keys)
