"""Trends, change points, survival and readings with operating regimes taken out."""

from __future__ import annotations

import math
import os
import random
import statistics

import pytest

from tests.fleets import frame, reading
from runlife.layout import SENSORS
from runlife.operators import lifecycle, ranks, regimes, wear
from runlife.plans import jobs


def _pettitt(values: list[tuple[int, float]]) -> tuple[int, int] | None:
    """Cycle and U of the change, by comparing all pairs."""
    best = (0, None, 0)
    for t in range(1, len(values)):
        u = sum((b > a) - (b < a) for _, a in values[:t] for _, b in values[t:])
        if abs(u) > best[0]:
            best = (abs(u), values[t][0], u)
    return best[1:] if best[0] else None


@pytest.mark.parametrize("block, bits, whole", [(4096, 14, 1 << 17), (4096, 14, 10), (8, 2, 10)])
def test_change_points_equal_all_pairs(spark, monkeypatch, block, bits, whole):
    # Engines longer than ``whole`` are spread over tasks; with small blocks they are ranked and summed in many slices.
    monkeypatch.setattr(wear, "BLOCK", block)
    monkeypatch.setattr(ranks, "VALUE_BITS", bits)
    rng = random.Random(5)
    series = {
        (1, "sensor_1"): [(c, round(rng.gauss(c > 40, 0.5), 6)) for c in range(1, 70) if c % 9],
        (1, "sensor_2"): [(c, float(rng.choice([-1, 0, 1]))) for c in range(1, 70)],
        (2, "sensor_1"): [(3, 1.0), (9, 1.0)],
        (2, "sensor_2"): [(3, 2.0), (9, 1.0)],
        (3, "sensor_1"): [(c, 1e6 if c == 20 else c * 1e-6) for c in range(1, 40)],
    }
    rows = [(unit, c, *(dict(series.get((unit, s), [])).get(c) for s in ("sensor_1", "sensor_2"))) for unit in (1, 2, 3) for c in range(1, 70)]
    readings = spark.createDataFrame(rows, "unit_id long, cycle long, sensor_1 double, sensor_2 double")
    lifetimes = spark.createDataFrame([("F01", unit, 100) for unit in (1, 2, 3)], "fleet string, unit_id long, lifetime long")
    got = {(r.unit_id, r.feature): r for r in wear.change_points(readings, lifetimes, ["sensor_1", "sensor_2"], whole=whole).collect()}
    want = {key: found for key, values in series.items() if (found := _pettitt(values))}
    assert {key: (r.change_cycle, r.statistic) for key, r in got.items()} == want
    for key, r in got.items():
        n = len(series[key])
        assert r.n_values == n and r.rul == 100 - r.change_cycle
        assert r.p_value == pytest.approx(min(1, 2 * math.exp(-6 * r.statistic**2 / (n**3 + n**2))))


def test_survival_counts_running_engines(spark):
    # Failures at 10, 20 and 20; engines still running at 10 and 15.
    ends = [(1, 10, "train"), (2, 20, "train"), (3, 20, "train"), (4, 10, "test"), (5, 15, "test")]
    rows = frame(spark, [reading(unit, c, split=split) for unit, last, split in ends for c in (1, last)])
    got = [tuple(r) for r in wear.survival_curve(rows).orderBy("cycle").collect()]
    assert got == [("F01", 10, 5, 1, 0.8), ("F01", 20, 2, 2, 0.0)]


def test_slopes_of_late_life(spark):
    rows = [reading(1, c, sensor_1=3.0 * c, sensor_2=5.0, sensor_3=-1.0 * c if c != 90 else None, sensor_4=1.0 if c == 100 else None) for c in range(1, 101)]
    got = {r.feature: r for r in wear.trend_slopes(lifecycle.with_life_stage(frame(spark, rows))).collect()}
    assert (got["sensor_1"].slope, got["sensor_1"].r, got["sensor_1"].rank, got["sensor_1"].n_readings) == (pytest.approx(3), pytest.approx(1), 1, 20)
    assert (got["sensor_3"].slope, got["sensor_3"].r, got["sensor_3"].rank, got["sensor_3"].n_readings) == (pytest.approx(-1), pytest.approx(-1), 2, 19)
    assert (got["sensor_2"].slope, got["sensor_2"].r, got["sensor_2"].rank) == (0, None, 3)
    assert (got["sensor_4"].slope, got["sensor_4"].n_readings) == (None, 1)


def test_readings_are_standardised_within_regimes(spark):
    clusters = spark.createDataFrame([("F01", 1, 0.0, 0.0, 0.0), ("F01", 2, 9.0, 0.0, 0.0)], "fleet string, cluster int, setting_1 double, setting_2 double, setting_3 double")
    at = lambda x: dict(setting_1=x, setting_2=0.0, setting_3=0.0)
    rows = frame(spark, [
        reading(1, 1, sensor_1=1.0, sensor_2=7.0, **at(0.1)), reading(1, 2, sensor_1=3.0, sensor_2=7.0, **at(0.0)),
        reading(1, 3, sensor_1=50.0, **at(8.0)), reading(1, 4, sensor_1=5.0), reading(2, 1, fleet="F09", sensor_1=5.0, **at(0.0)),
        reading(3, 1, split="test", sensor_1=6.0, sensor_2=8.0, sensor_3=1.0, **at(1.0)),
    ])
    got = {(r.unit_id, r.cycle): (r.regime, r.sensor_1, r.sensor_2, r.sensor_3) for r in regimes.normalised_sensors(rows, clusters).collect()}
    assert got == {
        (1, 1): (1, -1, 0, None), (1, 2): (1, 1, 0, None), (1, 3): (2, 0, None, None), (1, 4): (None,) * 4,
        (2, 1): (None,) * 4, (3, 1): (1, 4, 0, None),
    }


def test_regime_job_keeps_its_laws(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    summary = jobs.regime_degradation(spark, tables, scratch_dir).collect()
    assert jobs.regime_degradation(spark, tables, scratch_dir).count() == len(summary) > 0
    groups = {}
    for r in spark.read.parquet(f"{scratch_dir}/regime_normalised_sensors").where("split = 'train' AND regime IS NOT NULL").collect():
        for sensor in SENSORS:
            if r[sensor] is not None:
                groups.setdefault((r.fleet, r.regime, sensor), []).append(r[sensor])
    for z in groups.values():
        assert statistics.fmean(z) == pytest.approx(0, abs=1e-6)
        assert not any(z) or statistics.pstdev(z) == pytest.approx(1)
    assert spark.read.parquet(f"{scratch_dir}/sensor_change_points").count() > 0
    for r in summary:
        assert r.shift is None or r.shift == r.late_mean - r.early_mean


def test_shift_and_start_by_hand(spark):
    z = lambda unit, split, values: [("F01", split, unit, c, x, None) for c, x in enumerate(values, 1)]
    rows = z(1, "train", [1.0, 1.0, 2.0, None]) + z(2, "train", [4.0]) + z(3, "test", [2.0, 5.0]) + z(4, "train", [0.5] * 12)
    table = spark.createDataFrame(rows, "fleet string, split string, unit_id long, cycle long, sensor_1 double, sensor_2 double")
    shift = wear.train_test_shift(table, ["sensor_1", "sensor_2"]).orderBy("rank").collect()
    # Up to 1.0 stand 14 of 16 train readings and no test reading.
    assert [tuple(r) for r in shift] == [("F01", "sensor_1", 16, 2, 14 / 16, 1), ("F01", "sensor_2", 0, 0, None, 2)]
    lifetimes = spark.createDataFrame([("F01", 1, 20), ("F01", 2, 10), ("F01", 4, 900)], "fleet string, unit_id long, lifetime long")
    start = wear.start_and_lifetime(table.where("split = 'train'"), lifetimes, ["sensor_1", "sensor_2"]).orderBy("rank").collect()
    assert [tuple(r) for r in start] == [("F01", "sensor_1", 3, pytest.approx(-1), 1), ("F01", "sensor_2", 0, None, 2)]


def test_gaps_add_up(spark):
    rows = frame(spark, [reading(1, c) for c in (3, 4, 8)] + [reading(2, c, split="test") for c in (1, 2)])
    got = sorted(tuple(r) for r in wear.missing_cycles(rows).collect())
    assert got == [("F01", "train", 1, 1, 2, 2), ("F01", "train", 1, 5, 7, 3)]
