"""The pre-screening model finds temperatures that do not fit their neighbours."""

from __future__ import annotations

import datetime as dt
import random

from tidewater.plans import qc_model

SCHEMA = ("obs_id long, TRAJECTORY string, TIME timestamp_ntz, LATITUDE double, LONGITUDE double, DEPH double, "
          "TEMP double, TEMP_QC double")


def _series(flagged: bool):
    # Made-up observations of 20 platforms every ten minutes; every twentieth or so is a spike.
    rng = random.Random(7)
    rows = []
    for platform in range(20):
        for step in range(200):
            spike = rng.random() < 0.05
            flag = (4.0 if spike else 1.0) if flagged and platform % 4 else None
            rows.append((len(rows), f"p{platform}", dt.datetime(2025, 4, 1, 20) + dt.timedelta(minutes=10 * step), 10.0, 20.0,
                         0.0, platform + rng.random() * 0.2 + 5 * spike, flag))
    return rows


def test_unreviewed_spikes_are_found(spark):
    rows = _series(True)
    odd = [(90_001, None, None, None, None, None, None, None), (90_002, "p1", rows[0][2], 1.0, 1.0, 0.0, float("nan"), None)]
    got = qc_model.prescreen(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    unreviewed = {r["obs_id"]: r["p_bad"] for r in got if r["split"] == "unreviewed"}
    assert set(unreviewed) == {r[0] for r in rows + odd if r[7] is None}
    spikes = {r[0] for r in rows if r[7] is None and r[6] > int(r[1][1:]) + 1}
    found = {i for i, p in unreviewed.items() if p > 0.5 and i < 90_000}
    assert len(found & spikes) > 0.9 * len(spikes) and len(found - spikes) < 0.1 * len(spikes)
    assert got[0]["held_out_auc"] > 0.95


def test_neighbours_do_not_depend_on_the_day_boundary(spark):
    rows = _series(True)[:200]
    shifted = [(r[0], r[1], r[2] + dt.timedelta(hours=7), *r[3:]) for r in rows]
    columns = ["obs_id", "from_previous", "from_next", "from_median", "spread", "equal_share", "neighbours"]
    first, second = (sorted(qc_model.observation_features(spark.createDataFrame(r, SCHEMA)).select(columns).collect())
                     for r in (rows, shifted))
    assert first == second and len(first) == len(rows)
    assert first[0]["neighbours"] == 19 and first[100]["neighbours"] == 37


def test_observations_without_a_time_have_no_neighbours(spark):
    rows = [(i, "p", None, 1.0, 1.0, 0.0, 10.0 + i, None) for i in range(5)]
    got = qc_model.observation_features(spark.createDataFrame(rows, SCHEMA)).select("neighbours", "from_previous", "spread").distinct()
    assert [tuple(r) for r in got.collect()] == [(1.0, 0.0, 0.0)]


def test_without_reviews_nothing_is_scored(spark):
    got = qc_model.prescreen(spark.createDataFrame(_series(False)[:50], SCHEMA)).collect()
    assert len(got) == 50 and all(r["p_bad"] is None and r["held_out_auc"] is None for r in got)


def test_neighbours_equal_a_plain_search():
    # Made-up temperatures, some missing, several at one second.
    rng = random.Random(3)
    seconds = sorted(rng.randrange(0, 5 * qc_model.AROUND, 600) for _ in range(200))
    temps = [None if rng.random() < 0.1 else round(rng.uniform(10, 12), 1) for _ in seconds]
    for second, own, got in zip(seconds, temps, qc_model.look_around(seconds, temps), strict=True):
        near = [(s, t) for s, t in zip(seconds, temps) if abs(s - second) <= qc_model.AROUND and t is not None]
        values, n = sorted(t for _, t in near), len(near)
        before, after = [t for s, t in near if s < second], [t for s, t in near if s > second]
        assert got == (before[-1] if before else None, after[0] if after else None, values[n // 4], values[n // 2],
                       values[n * 3 // 4], values.count(own), n)
