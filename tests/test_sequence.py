"""Running values and ranks of hot keys against plain versions."""

from __future__ import annotations

import datetime as dt
import random

from conftest import assert_same_rows, compare_with_sql
from tidewater.operators.sequence import earlier_max
from tidewater.plans import fishery


def test_earlier_maximum_crosses_buckets_and_null_keys(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(200))]),
             i, rng.choice([None, rng.random()])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, at timestamp_ntz, id int, v double")
    want = []
    for row in rows:
        order = lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[2])
        before = [r[3] for r in rows if r[0] == row[0] and order(r) < order(row) and r[3] is not None]
        want.append((row[2], max(before, default=None)))
    assert_same_rows(earlier_max(df, ["k"], ["at", "id"], "v", "top").select("id", "top").collect(), want)


def test_consumption_ranks_equal_one_window(spark, duck, tables_dir):
    compare_with_sql(fishery.fishery_consumption_rank(spark, tables_dir), duck, fishery.CONSUMPTION_RANK_SQL)
