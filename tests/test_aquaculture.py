"""Aquaculture long table and reports, against reference SQL and built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, compare_with_sql
from tidewater.operators.reshape import unpivot_years, year_columns
from tidewater.plans import aquaculture as aq


@pytest.mark.parametrize("job, sql", [
    (aq.aquaculture_long, aq.LONG_TABLE_SQL),
    (aq.aquaculture_long_float32, aq.LONG_TABLE_FLOAT32_SQL),
    (aq.unpivot_years_job, aq.UNPIVOTED_CELLS_SQL),
    (aq.aquaculture_country_year_totals, aq.COUNTRY_YEAR_TOTALS_SQL),
    (aq.aquaculture_top_producers, aq.TOP_PRODUCERS_SQL),
    (aq.aquaculture_yoy_growth, aq.YOY_GROWTH_SQL),
    (aq.aquaculture_flag_share, aq.FLAG_SHARE_SQL),
    (aq.aquaculture_duplicate_rows, aq.DUPLICATE_ROWS_SQL),
    (aq.aquaculture_environment_mix, aq.ENVIRONMENT_MIX_SQL),
    (aq.aquaculture_production_pivot, aq.PRODUCTION_PIVOT_SQL),
    (aq.aquaculture_revisions, aq.REVISIONS_SQL),
])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    compare_with_sql(job(spark, tables_dir), duck, sql)


def _wide(spark, rows):
    schema = ("country_name_en string, species_name_en string, area_name_en string, environment_name_en string, "
              "unit_name string, y2001 string, y2001_flag string, y2000 string, y2000_flag string, source_file string")
    return spark.createDataFrame(rows, schema)


def test_long_rows_follow_the_text_rules(spark):
    # Made-up download rows covering each value and flag rule.
    rows = [
        ("Alpha ", "s", "a", "Marine", "Tonnes - live weight", " 12 ", "A", "n/a", "E", "f1"),
        ("ALPHA", "s", "a", "Marine", None, "5", "A", "6", "A", "f1"),
        ("Beta", "s", "a", "Freshwater", "Number", "1.2e3", "", "12,5", "E", "f1"),
        ("Beta", "s", "a", "Freshwater", "Number", "NaN", "E", "0", "e", "f1"),
        ("Beta", "s", "a", "Freshwater", "Number", "...", " E", "-", None, "f1"),
        ("Beta", "s", "a", "Freshwater", "Number", "1d", "E", "Infinity", "E", "f1"),
    ]
    got = aq.to_long(_wide(spark, rows)).collect()
    assert_same_rows(got, [
        ("Alpha ", "Tonnes - live weight", 2001, 12.0, "A"),
        ("Beta", "Number", 2001, 1200.0, ""),
        ("Beta", "Number", 2000, 0.0, "e"),
    ])


def test_unpivot_gives_one_row_per_year_column(spark):
    rows = [("c", "s", "a", "e", "u", None, None, "1", "A", "f")] * 3
    cells = unpivot_years(_wide(spark, rows), ["country_name_en", "source_file"])
    assert cells.count() == 6
    assert sorted(r["year"] for r in cells.collect()) == [2000, 2000, 2000, 2001, 2001, 2001]


def test_unpivot_plan_is_one_scan_and_no_shuffle(spark, tables_dir):
    plan = aq.unpivot_years_job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan
    assert "Generate" in plan


def test_missing_flag_column_is_an_error(spark):
    df = spark.createDataFrame([("c", "1")], "country_name_en string, y2001 string")
    with pytest.raises(ValueError):
        year_columns(df)


def test_no_year_column_is_an_error(spark):
    df = spark.createDataFrame([("c",)], "country_name_en string")
    with pytest.raises(ValueError):
        year_columns(df)


def test_float32_rounds_like_a_float(spark):
    rows = [("c", "s", "a", "e", "u", "16777217", "A", "0.1", "A", "f")]
    got = {r["year"]: r["value"] for r in aq.to_long(_wide(spark, rows), value_type="float").collect()}
    assert got[2001] == 16777216.0
    assert abs(got[2000] - 0.1) > 1e-12 and abs(got[2000] - 0.1) < 1e-8


def test_csv_by_year_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "by_year")
    back = aq.aquaculture_csv_by_year(spark, small_dir, out)
    expected = aq.aquaculture_long(spark, small_dir).withColumn(
        "flag", F.when(F.col("flag") != "", F.col("flag")))
    assert_same_rows(back.collect(), expected.collect())
    folders = {p.name for p in (tmp_path / "by_year").iterdir() if p.is_dir()}
    years = {r[0] for r in expected.select("year").distinct().collect()}
    assert folders == {f"year_folder={y}" for y in years}
