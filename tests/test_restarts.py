"""Long headers, new checkpoints, other time zones and positions; file contents are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tidewater.functions import floor_hour
from tidewater.operators.components import connected_components
from tidewater.operators.ordering import with_global_position


def test_hours_do_not_follow_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):  # 02:30 does not exist there on this day
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:30:15.5' AS t").select(floor_hour("t").alias("h")).first()
            assert row.h == datetime(2025, 3, 9, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_positions_without_exchange_reuse(spark):
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = with_global_position(spark.range(3_000).select((F.col("id") * 7 % 3_000).alias("x")), [F.col("x")]).collect()
        assert all(r.position == r.x + 1 for r in rows) and len(rows) == 3_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    vertices = spark.createDataFrame([(i,) for i in [*range(1, 61), *range(100, 130), 500]], "v long")
    found = {r.v: r.component for r in connected_components(vertices, spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {i: 1 if i < 61 else 100 if i < 200 else 500 for i in found} and len(found) == 91
