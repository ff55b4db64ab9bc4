"""Wear alarms, fault modes, models tried across fleets and tables refreshed after corrections."""

from __future__ import annotations

import itertools
import os
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fleets import frame, reading
from runlife.layout import FEATURES, SENSORS
from runlife.operators import alarms, fault_modes, lifecycle, ranks, refresh, timeline
from runlife.plans import jobs
from runlife.sources.tables import read_fleets

READINGS = "fleet string, split string, unit_id long, cycle long, sensor_1 double, sensor_2 double"


def test_medians_of_large_groups_are_exact(spark):
    rng = random.Random(3)
    groups = {g: [rng.choice([rng.gauss(0, 50), 1.5, -0.25, 1e9]) for _ in range(n)] for g, n in enumerate([1, 2, 7, 400, 401])}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(0, None), (9, None)]
    got = dict(map(tuple, ranks.medians(spark.createDataFrame(rows, "g int, value double"), ["g"]).collect()))
    assert got == {g: statistics.median(values) for g, values in groups.items()}


def _first_alarm(series: list[tuple[int, float]], lower: float, upper: float) -> tuple[int, str] | None:
    for i in range(9, len(series)):
        median = statistics.median(v for _, v in series[i - 9 : i + 1])
        if median > upper + 0.001:
            return series[i][0], "up"
        if median < lower - 0.001:
            return series[i][0], "down"
    return None


@pytest.mark.parametrize("group, whole", [(4096, 1 << 17), (4096, 20), (16, 20)])
def test_alarms_equal_a_loop_over_each_engine(spark, monkeypatch, group, whole):
    # Engines longer than ``whole`` are spread over tasks; with small groups every series is judged in many pieces.
    monkeypatch.setattr(timeline.with_neighbour_groups, "__defaults__", (group,))
    rng = random.Random(8)
    rows = []
    for unit, split, drift in [(1, "train", 0.05), (2, "test", -0.05), (3, "train", 0.0), (4, "test", 0.2)]:
        for c in range(1, 9 if unit == 4 else 90):
            if c % 7:
                glitch = 500.0 if c == 20 else 0.0
                rows.append(("F01", split, unit, c, rng.gauss(drift * c, 1) + glitch, None if c % 3 else rng.gauss(-drift * c, 1)))
    fences = spark.createDataFrame([("F01", "sensor_1", -2.0, 2.0), ("F01", "sensor_2", -1.0, 1.0)], "fleet string, feature string, lower double, upper double")
    found = alarms.wear_alarms(spark.createDataFrame(rows, READINGS), fences, ["sensor_1", "sensor_2"], whole=whole).collect()
    want = {}
    for unit, (i, lower, upper) in itertools.product((1, 2, 3, 4), ((4, -2.0, 2.0), (5, -1.0, 1.0))):
        alarm = _first_alarm([(r[3], r[i]) for r in rows if r[2] == unit and r[i] is not None], lower, upper)
        if alarm:
            want[unit, f"sensor_{i - 3}"] = alarm
    assert {(r.unit_id, r.feature): (r.alarm_cycle, r.direction) for r in found} == want
    assert {1, 2} <= {unit for unit, _ in want} and 4 not in {unit for unit, _ in want}
    for r in found:
        assert r.rul == (89 - r.alarm_cycle if r.split == "train" else None)


def test_stored_lifetimes_spare_the_readings_a_shuffle(spark, scratch_dir):
    rows = [reading(unit, c, sensor_1=float(c)) for unit, n in ((1, 40), (2, 7)) for c in range(1, n + 1)]
    frame(spark, rows).write.parquet(f"{scratch_dir}/rows")
    stored = spark.read.parquet(f"{scratch_dir}/rows")
    lifecycle.unit_lifetimes(stored).write.parquet(f"{scratch_dir}/lifetimes")
    healthy = alarms.healthy_rows(stored, spark.read.parquet(f"{scratch_dir}/lifetimes"))
    assert "hashpartitioning" not in healthy._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, healthy.collect())) == sorted(map(tuple, alarms.healthy_rows(stored).collect()))
    assert healthy.count() == 8 + 1


def test_early_and_late_warnings_are_told_apart(spark):
    found = [("F01", "train", 1, "sensor_2", 90, "up", 10), ("F01", "train", 2, "sensor_2", 95, "up", 5),
             ("F01", "train", 3, "sensor_2", 80, "up", 20), ("F01", "test", 4, "sensor_1", 50, "down", None)]
    table = spark.createDataFrame(found, "fleet string, split string, unit_id long, feature string, alarm_cycle long, direction string, rul long")
    engines = spark.createDataFrame([(1, "F01", "train"), (2, "F01", "train"), (3, "F01", "train"), (4, "F01", "test"), (5, "F02", "test")], "unit_id long, fleet string, split string")
    got = [tuple(r) for r in alarms.early_warnings(table, engines, ["sensor_1", "sensor_2"]).orderBy("fleet", "rank").collect()]
    assert got == [
        ("F01", "sensor_2", 3, 3, 2, 7.5, 0, 1), ("F01", "sensor_1", 3, 0, 0, None, 1, 2),
        ("F02", "sensor_1", 0, 0, 0, None, 0, 1), ("F02", "sensor_2", 0, 0, 0, None, 0, 2),
    ]


def _cost(points: np.ndarray, groups: list[int]) -> float:
    groups = np.array(groups)
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups.tolist()))


def test_modes_are_the_best_of_all_groupings(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    rng = np.random.default_rng(4)
    points = rng.normal(size=(11, 2)) + np.where(np.arange(11) % 3 == 0, 1.5, -0.5)[:, None]
    rows = [("F01", 50 - i, *map(float, p)) for i, p in enumerate(points)] + [("F02", i, 1.0, 1.0) for i in (7, 8)]
    wear = spark.createDataFrame(rows, "fleet string, unit_id long, sensor_1 double, sensor_2 double")
    fleets = spark.createDataFrame([("F01", 2), ("F02", 3)], "fleet string, n_fault_modes int")
    features = ["sensor_1", "sensor_2"]
    best = min(_cost(points, groups) for groups in itertools.product((0, 1), repeat=11))
    for sample in (1000, 6):  # starting centres from all engines, and from some of them
        got = {(r.fleet, r.unit_id): r.mode for r in fault_modes.fault_modes(wear, fleets, features, sample=sample).collect()}
        modes = [got["F01", 50 - i] for i in range(11)]
        assert modes[-1] == 1 and set(modes) == {1, 2} and got["F02", 7] == got["F02", 8] == 1
        centres = {m: points[np.array(modes) == m].mean(axis=0) for m in (1, 2)}
        for p, m in zip(points, modes):
            assert ((p - centres[m]) ** 2).sum() <= ((p - centres[3 - m]) ** 2).sum() + 1e-9
        if sample == 1000:
            assert _cost(points, modes) == pytest.approx(best)


@pytest.mark.parametrize("whole", [1 << 17, 50])
def test_wear_is_the_movement_of_medians(spark, whole):
    rows = [reading(1, c, sensor_1=float(c), sensor_2=1.0 if c < 50 else None) for c in range(1, 101)] + [reading(2, 1)]
    got = {r.unit_id: r for r in fault_modes.unit_wear(lifecycle.with_life_stage(frame(spark, rows)), whole=whole).collect()}
    assert got[1].sensor_1 == 90.5 - 10.5 and got[1].sensor_2 == 0 and all(got[2][c] == 0 for c in SENSORS)


def test_wear_skips_missing_readings(spark):
    rng = random.Random(5)
    rows = [reading(1, c, **{s: rng.choice([None, rng.gauss(0, 1)]) for s in SENSORS[:9]}) for c in range(1, 61)]
    staged = lifecycle.with_life_stage(frame(spark, rows))
    whole, sliced = (fault_modes.unit_wear(staged, whole=n).first() for n in (1 << 17, 10))
    for i, s in enumerate(SENSORS):
        early, late = ([r[7 + i] for r in rows if r[7 + i] is not None and low < r[1] / 60 <= high] for low, high in ((0, 0.2), (0.8, 1)))
        want = statistics.median(late) - statistics.median(early) if early and late else 0
        assert whole[s] == pytest.approx(want) and sliced[s] == pytest.approx(want)


def test_fault_mode_study_follows_from_its_modes(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    summary = jobs.fault_mode_study(spark, tables, scratch_dir).collect()
    modes = spark.read.parquet(f"{scratch_dir}/fault_mode_clusters").collect()
    allowed = {r.fleet: r.n_fault_modes for r in read_fleets(spark, tables).collect()}
    assert len({r.unit_id for r in modes}) == len(modes) > 0
    for r in summary:
        fleet = [m for m in modes if m.fleet == r.fleet]
        own = [m[r.feature] for m in fleet if m["mode"] == r["mode"]]
        assert (r.n_engines, r["shift"], r.fleet_shift) == (len(own), statistics.median(own), statistics.median(m[r.feature] for m in fleet))
        assert r["mode"] <= allowed[r.fleet]


def test_transferred_models_beat_a_guess_by_age_at_home(spark, data_dir, scratch_dir):
    summary = jobs.rul_transfer(spark, os.path.join(data_dir, "sf0.1"), scratch_dir).collect()
    home = [r for r in summary if r.train_fleet == r.test_fleet]
    assert sum(r.n_engines for r in home) >= 100
    assert sum(r.n_engines * r.rmse**2 for r in home) < sum(r.n_engines * r.rmse_by_age**2 for r in home)
    fleets = {r.train_fleet for r in summary}
    assert {(a, r.test_fleet) for a in fleets for r in home} <= {(r.train_fleet, r.test_fleet) for r in summary}


def _table(spark, path: str, columns: list[str]) -> list[tuple]:
    return sorted(map(tuple, spark.read.parquet(path).select(*columns).collect()), key=repr)


def test_refresh_gives_the_tables_of_the_corrected_readings(spark, scratch_dir):
    rows = [reading(unit, c, sensor_1=float(c)) for unit, n in [(1, 5), (2, 4), (3, 2), (4, 3)] for c in range(1, n + 1)]
    rows += [reading(5, 1, split="test")]
    frame(spark, rows).write.parquet(f"{scratch_dir}/in/engine_cycles.parquet")
    change = lambda seq, op, unit, cycle, split="train", **v: (seq, op, unit, cycle, "F01", split, *[v.get(c) for c in FEATURES])
    changes = [
        change(1, "upsert", 1, 9, sensor_1=9.0), change(2, "delete", 2, 4), change(3, "upsert", 2, 1, sensor_1=7.0),
        change(4, "delete", 3, 1), change(5, "delete", 3, 2), change(6, "upsert", 4, 3, sensor_1=3.0), change(7, "upsert", 5, 1, "test", sensor_1=1.0),
    ]
    schema = "change_seq long, op string, unit_id long, cycle long, fleet string, split string, " + ", ".join(f"{c} double" for c in FEATURES)
    log = spark.createDataFrame(changes, schema).withColumn("changed_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    log.write.parquet(f"{scratch_dir}/in/cycle_corrections.parquet")

    jobs.store_life_tables(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    for _ in range(2):  # the same corrections again change nothing
        report = jobs.refresh_life_tables(spark, f"{scratch_dir}/in", f"{scratch_dir}/in", f"{scratch_dir}/out")
        assert sorted(map(tuple, report.collect())) == [(1, "F01", 1, 0, 0, 5, 9), (2, "F01", 0, 1, 1, 4, 3), (3, "F01", 0, 2, 0, 2, None)]
        merged = jobs.merge_corrections(spark, f"{scratch_dir}/in", f"{scratch_dir}/whole").where("split = 'train'")
        for name, derive in jobs.LIFE_TABLES.items():
            want = derive(merged)
            assert _table(spark, f"{scratch_dir}/out/{name}", want.columns) == sorted(map(tuple, want.collect()), key=repr)


def test_refresh_leaves_other_buckets_alone(spark, scratch_dir):
    path = f"{scratch_dir}/lifetimes"
    table = spark.createDataFrame([("F01", unit, 10) for unit in range(40)], "fleet string, unit_id long, lifetime long")
    refresh.store_engines(table, path)
    files = lambda: {os.path.relpath(os.path.join(d, f), path) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    before = files()
    refresh.replace_engines(spark, path, table.where("unit_id = 3"), table.where("unit_id = 3").withColumn("lifetime", F.lit(11).cast("long")), f"{scratch_dir}/staging")
    assert len(before - files()) == 1
    assert {r.unit_id for r in spark.read.parquet(path).where("lifetime = 11").collect()} == {3}
    assert spark.read.parquet(path).count() == 40
