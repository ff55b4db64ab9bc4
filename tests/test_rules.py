"""Edge cases: nulls, NaN, constants, boundaries, repeats and skewed engines."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from runlife.layout import FEATURES
from runlife.operators import correlation, current, lifecycle, stages, timeline
from runlife.operators.lifecycle import stage_columns
from tests.fleets import T0, frame, reading


def test_pearson_pairwise_complete(spark):
    df = spark.createDataFrame(
        [("F", 1.0, 2.0), ("F", 2.0, 4.0), ("F", 3.0, 7.0), ("F", 100.0, None)],
        "fleet string, a double, b double",
    )
    r = correlation.pair_correlations(df, [("a", "b")]).collect()[0]["r"]
    assert r == pytest.approx(0.993399, abs=1e-6)


def test_correlation_of_large_numbers_is_exact(spark):
    # Engine ids are far larger than the differences between them.
    rng = random.Random(2)
    rows = [("F", 10_000_000_000_000 + i, rng.gauss(i * 1e-3, 1)) for i in range(400)]
    df = spark.createDataFrame(rows, "fleet string, a long, b double").repartition(7)
    r = correlation.pair_correlations(df, [("a", "b")]).collect()[0]["r"]
    assert r == pytest.approx(statistics.correlation([a - 10_000_000_000_000 for _, a, _ in rows], [b for *_, b in rows]), abs=5e-7)


def test_constant_column_gives_null_not_error(spark):
    rows = [("F", float(i % 7), 518.67) for i in range(20631)]
    df = spark.createDataFrame(rows, "fleet string, a double, b double").repartition(7)
    assert correlation.pair_correlations(df, [("a", "b"), ("b", "b")]).where("r IS NOT NULL").count() == 0


def test_exact_quartiles_interpolate(spark):
    from runlife.operators.lifecycle import count_summary

    df = spark.createDataFrame([("F", v) for v in (1, 2, 3, 10)], "fleet string, v bigint")
    s = count_summary(df, "v").collect()[0]
    assert (s["q25"], s["q75"]) == (1.75, 4.75)


@pytest.mark.parametrize(
    "progress, stage",
    [(0.0, "Early-life"), (0.2, "Early-life"), (0.8, "Mid-life"), (1.0, "Late-life"), (1.2, None)],
)
def test_stage_bins_closed_on_the_right(spark, progress, stage):
    label, _ = stage_columns(F.lit(progress))
    assert spark.range(1).select(label.alias("s")).collect()[0]["s"] == stage


def test_constant_sensor_scales_to_zero(spark):
    rows = [reading(u, c, sensor_1=518.67, sensor_2=float(c)) for u, n in [(1, 13), (2, 29), (3, 7)] for c in range(1, n + 1)]
    staged = lifecycle.with_life_stage(current.current_rows(frame(spark, rows)))
    z = stages.stage_means_scaled(stages.stage_means(staged, ["sensor_1", "sensor_2"]))
    assert {r["z"] for r in z.where(F.col("feature") == "sensor_1").collect()} == {0.0}


def test_current_rows_latest_wins_and_conflicts_drop(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        reading(1, 1, sensor_1=1.0),
        reading(1, 1, sensor_1=1.0),  # exact repeat
        reading(1, 2, sensor_1=2.0),
        reading(1, 2, sensor_1=2.5, at=later),  # re-sent, later arrival wins
        reading(1, 3, sensor_1=3.0, at=later),
        reading(1, 3, sensor_1=3.1, at=later),  # two versions at the same arrival
        reading(1, 4, sensor_1=float("nan")),
    ]
    cur = {r["cycle"]: r["sensor_1"] for r in current.current_rows(frame(spark, rows)).collect()}
    assert cur == {1: 1.0, 2: 2.5, 4: None}
    conflicts = {r["cycle"]: (r["n_rows"], r["n_versions"]) for r in current.key_conflicts(frame(spark, rows)).collect()}
    assert conflicts == {1: (2, 1), 2: (2, 2), 3: (2, 2)}


def test_duplicate_rows_gives_n_minus_one_copies(spark):
    rows = [reading(1, 1, sensor_1=None)] * 3 + [reading(1, 2, sensor_1=float("nan"))] * 2 + [reading(1, 3)]
    dup = current.duplicate_rows(frame(spark, rows)).collect()
    assert sorted(r["cycle"] for r in dup) == [1, 1, 2]
    assert all(r["sensor_1"] is None for r in dup)


def test_merge_corrections_upsert_delete_and_idempotent(spark):
    cur = current.current_rows(frame(spark, [reading(1, c, sensor_1=float(c)) for c in (1, 2, 3)]))
    at = T0 + dt.timedelta(days=9)
    change_cols = (
        "change_seq bigint, op string, changed_at timestamp_ntz, unit_id bigint, cycle bigint, "
        "fleet string, split string, " + ", ".join(f"{c} double" for c in FEATURES)
    )
    nulls = [None] * 24

    def change(seq, op, cycle, s1=None):
        vals = list(nulls)
        vals[3] = s1
        return (seq, op, at, 1, cycle, "F01", "train", *vals)

    changes = spark.createDataFrame(
        [change(1, "upsert", 2, 20.0), change(1, "upsert", 2, 20.0), change(2, "delete", 3), change(3, "upsert", 9, 90.0)],
        change_cols,
    )
    merged = current.merge_corrections(cur, changes)
    got = {r["cycle"]: (r["sensor_1"], r["changed_at"] is not None) for r in merged.collect()}
    assert got == {1: (1.0, False), 2: (20.0, True), 9: (90.0, True)}
    again = current.merge_corrections(merged.drop("changed_at"), changes)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_neighbour_windows_exact_across_position_groups(spark):
    """Halo rows make small position groups agree with one window per engine."""
    rng = random.Random(3)
    rows = []
    for unit, n in [(1, 60), (2, 7), (3, 1), (4, 33)]:
        cycles = sorted(rng.sample(range(1, 4 * n + 2), n))
        for c in cycles:
            v = None if rng.random() < 0.05 else round(rng.uniform(0, 10), 2)
            rows.append((unit, c, v))
    df = spark.createDataFrame(rows, "unit_id bigint, cycle bigint, value double")
    w = Window.partitionBy("unit_id").orderBy("cycle")
    frame_w = w.rowsBetween(-5, 4)
    brute = df.select(
        "unit_id",
        "cycle",
        F.lag("value").over(w).alias("prev"),
        F.when(F.count("value").over(frame_w) == 10, F.avg("value").over(frame_w)).alias("mean"),
    )
    lagged = timeline.with_previous(df, ["value"], group=3).select("unit_id", "cycle", F.col("value_prev").alias("prev"))
    smooth = timeline.with_centred_mean(df, "value", 10, group=11).select("unit_id", "cycle", F.col("rolling_mean").alias("mean"))
    got = lagged.join(smooth, ["unit_id", "cycle"])
    assert sorted(got.collect()) == sorted(brute.collect())


def test_blocks_split_a_long_engine(spark):
    rows = [(1, c) for c in range(1, 200)] + [(2, c) for c in range(5, 9)]
    df = spark.createDataFrame(rows, "unit_id bigint, cycle bigint")
    blocks = timeline.unit_blocks(df, block=16)
    assert blocks.where("unit_id = 1").count() == 13
    pos = timeline.with_position(df, block=16)
    got = {(r["unit_id"], r["cycle"]): (r["_pos"], r["lifetime"]) for r in pos.collect()}
    assert got[(1, 199)] == (199, 199)
    assert got[(2, 5)] == (1, 8)


def test_choosing_current_readings_sorts_them_once(spark):
    late = T0 + dt.timedelta(days=9)
    rows = [
        reading(1, 1, sensor_1=1.0), reading(1, 1, sensor_1=2.0, at=late), reading(1, 1, sensor_1=2.0, at=late),
        reading(1, 2, sensor_1=1.0, at=late), reading(1, 2, sensor_1=3.0, at=late), reading(1, 2, sensor_1=3.0, at=late),
        reading(1, 3, sensor_1=None, at=late), reading(1, 3, sensor_1=float("nan"), at=late), reading(1, 3, sensor_1=4.0),
    ]
    got = current.current_rows(frame(spark, rows))
    assert sorted((r.unit_id, r.cycle, r.sensor_1) for r in got.collect()) == [(1, 1, 2.0), (1, 3, None)]
    assert got._jdf.queryExecution().sparkPlan().toString().count("Window [") == 2
    plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Sort [") == 1
