"""Platform offsets against a direct least-squares solution."""

from __future__ import annotations

import random

import numpy as np

from tidewater.operators.offsets import common_offsets
from tidewater.plans import ocean
from tidewater.plans.ocean import clean_temperatures, on_globe


def _direct(rows: list[tuple]) -> dict[str, tuple]:
    """``observer: (group, shared cells, offset)`` from one dense system."""
    observers, cells = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    inside = {c: {r[0] for r in rows if r[1] == c} for c in cells}
    group = {o: o for o in observers}
    for members in [*inside.values()] * len(observers):
        least = min(group[o] for o in members)
        changed = {group[o] for o in members} - {least}
        if changed:
            group = {o: least if g in changed else g for o, g in group.items()}
    system = np.zeros((len(rows) + len(set(group.values())), len(observers) + len(cells)))
    for i, (o, c, _) in enumerate(rows):
        system[i, observers.index(o)] = system[i, len(observers) + cells.index(c)] = 1
    for i, g in enumerate(sorted(set(group.values())), len(rows)):
        system[i, [observers.index(o) for o in observers if group[o] == g]] = 1
    values = np.concatenate([[r[2] for r in rows], np.zeros(len(system) - len(rows))])
    offsets = np.linalg.lstsq(system, values, rcond=None)[0]
    return {o: (group[o], sum(r[0] == o and len(inside[r[1]]) > 1 for r in rows), offsets[i]) for i, o in enumerate(observers)}


def _check(found, rows: list[tuple]) -> None:
    got, expected = {r[0]: tuple(r)[1:] for r in found.collect()}, _direct(rows)
    assert got.keys() == expected.keys()
    for name, (group, shared, offset) in expected.items():
        assert got[name][:2] == (group, shared) and abs(got[name][2] - offset) < 1e-5, name


def test_offsets_of_chains_groups_and_lone_platforms(spark):
    rng = random.Random(2)
    rows = [(f"chain{i:02}", i + j, rng.gauss(15, 3)) for i in range(25) for j in (0, 1)]
    rows += [(f"dense{i}", 100 + c, i + c + rng.gauss(0, 1)) for i in range(6) for c in range(12) if rng.random() < 0.7]
    rows += [("lone", 500, 9.0), ("lone", 501, 12.0), ("pair1", 600, 3.0), ("pair2", 600, 5.0)]
    _check(common_offsets(spark.createDataFrame(rows, "who string, cell int, t double"), "who", ["cell"], "t"), rows)
    assert common_offsets(spark.createDataFrame([], "who string, cell int, t double"), "who", ["cell"], "t").count() == 0


def test_offsets_of_stored_observations(spark, small_dir):
    means = on_globe(clean_temperatures(ocean.ocean_observations(spark, small_dir))).selectExpr(
        "platform", "struct(to_date(TIME), floor(LATITUDE), floor(LONGITUDE)) cell", "TEMP").groupBy("platform", "cell").avg("TEMP")
    _check(ocean.ocean_platform_offsets(spark, small_dir), [tuple(r) for r in means.collect()])
