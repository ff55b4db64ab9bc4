"""Sketches within their bounds, regimes as a fixed point, the RUL model, jobs and summaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from runlife.layout import LAYOUT, SENSORS
from runlife.operators import correlation, lifecycle, outliers, profile, regimes
from runlife.plans import degradation, health, jobs, life_study
from runlife.plans.base import load_current, load_current_train
from runlife.sources.tables import read_engine_cycles, read_fleets


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_approx_distinct_within_ten_percent(spark, tables):
    raw = read_engine_cycles(spark, tables)
    exact = profile.distinct_counts(raw)
    approx = profile.approx_distinct_counts(raw)
    both = exact.join(approx, ["fleet", "split", "feature"]).collect()
    assert len(both) == exact.count()
    for r in both:
        assert abs(r["n_distinct_approx"] - r["n_distinct"]) <= 0.1 * r["n_distinct"]


def test_approx_quartiles_are_readings_near_the_rank(spark, tables):
    rows = load_current_train(spark, tables)
    approx = outliers.approx_sensor_quartiles(rows).collect()
    long = rows.unpivot(["fleet"], [f"sensor_{i}" for i in range(1, 22)], "feature", "value").where("value IS NOT NULL")
    values = {}
    for r in long.collect():
        values.setdefault((r["fleet"], r["feature"]), []).append(r["value"])
    for r in approx:
        v = sorted(values[(r["fleet"], r["feature"])])
        n = len(v)
        for q, p in ((r["q1_approx"], 0.25), (r["q3_approx"], 0.75)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks, "sketch must return a reading"
            assert min(abs(k - p * n) for k in ranks) <= 0.001 * n + 1
        assert r["q1_approx"] <= r["q3_approx"]


def test_approx_lifetime_summary(spark, tables):
    rows = load_current_train(spark, tables)
    lifetimes = lifecycle.unit_lifetimes(rows)
    got = {r["fleet"]: r for r in lifecycle.approx_lifetime_summary(lifetimes).collect()}
    per_fleet = {}
    for r in lifetimes.collect():
        per_fleet.setdefault(r["fleet"], []).append(r["lifetime"])
    for fleet, v in per_fleet.items():
        v.sort()
        g = got[fleet]
        assert (g["n"], g["min"], g["max"]) == (len(v), v[0], v[-1])
        assert g["mean"] == pytest.approx(sum(v) / len(v))
        for q, p in ((g["q25"], 0.25), (g["q50"], 0.5), (g["q75"], 0.75)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert min(abs(k - p * len(v)) for k in ranks) <= 0.01 * len(v) + 1


def test_regimes_are_a_fixed_point(spark, tables):
    rows = load_current(spark, tables)
    clusters, assignment = regimes.operating_regimes(rows, read_fleets(spark, tables))
    got = clusters.collect()
    k = {r["fleet"]: r["n_conditions"] for r in read_fleets(spark, tables).collect()}
    by_fleet = {}
    for r in got:
        by_fleet.setdefault(r["fleet"], []).append(r)
    for fleet, cs in by_fleet.items():
        assert len(cs) <= k[fleet]
        assert [c["cluster"] for c in sorted(cs, key=lambda c: (c["setting_1"], c["setting_2"]))] == list(range(1, len(cs) + 1))
    # Each centre is the mean of the rows assigned to it, and sizes add up.
    means = assignment.groupBy("fleet", "cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(s).alias(s) for s in ("setting_1", "setting_2", "setting_3")]
    )
    m = {(r["fleet"], r["cluster"]): r for r in means.collect()}
    for c in got:
        a = m[(c["fleet"], c["cluster"])]
        assert a["n"] == c["n_rows"]
        for s in ("setting_1", "setting_2", "setting_3"):
            assert a[s] == pytest.approx(c[s], abs=1e-9)


def test_sensor_health_matches_its_sources(spark, tables):
    h = {(r["fleet"], r["feature"]): r for r in health.sensor_health_summary(spark, tables).collect()}
    for r in life_study.sensor_noise(spark, tables).collect():
        assert h[(r["fleet"], r["feature"])]["noise_std"] == r["noise_std"]
    for r in degradation.corr_with_rul(spark, tables).collect():
        assert h[(r["fleet"], r["feature"])]["r_rul"] == r["r"]
    for r in degradation.outlier_counts(spark, tables).collect():
        assert h[(r["fleet"], r["feature"])]["n_outliers"] == r["n_outliers"]


def test_degradation_job_writes_and_reruns(spark, tables, scratch_dir):
    first = jobs.degradation_eda(spark, tables, scratch_dir, fleets=["F01", "F02"]).collect()
    assert {r["fleet"] for r in first} <= {"F01", "F02"}
    for name in ("corr_matrix", "lifetime_density", "rul_histogram", "iqr_fences", "top_outlier_trace"):
        assert os.path.isdir(os.path.join(scratch_dir, name))
    again = jobs.degradation_eda(spark, tables, scratch_dir, fleets=["F01", "F02"])
    assert sorted(again.collect()) == sorted(first)


@pytest.mark.parametrize("name", ["corr_with_cycle", "sensor_corr_matrix", "corr_pairs"])
def test_parts_of_the_matrix_equal_their_reports(spark, tables, name):
    matrix = degradation.corr_matrix(spark, tables)
    part = {
        "corr_with_cycle": lambda: correlation.matrix_row(matrix, "cycle", LAYOUT),
        "sensor_corr_matrix": lambda: correlation.matrix_block(matrix, SENSORS),
        "corr_pairs": lambda: correlation.ranked_pairs(correlation.matrix_block(matrix, SENSORS)),
    }[name]()
    want = getattr(degradation, name)(spark, tables)
    key = [c for c in want.columns if c != "r"]
    rows = lambda df: sorted(df.select(*key, "r").collect(), key=lambda r: r[:-1])
    got, want = rows(part), rows(want)
    assert [r[:-1] for r in got] == [r[:-1] for r in want]
    # Engine ids are large numbers close together, so their correlations keep about seven digits.
    digits = lambda r: 1e-6 if "unit_id" in tuple(r) else 1e-9
    assert all(a.r == b.r or a.r == pytest.approx(b.r, abs=digits(a)) for a, b in zip(got, want))


def test_life_stage_job_writes_every_table(spark, tables, scratch_dir):
    summary = jobs.life_stage_study(spark, tables, scratch_dir, fleets=["F01", "F02"])
    assert {r["fleet"] for r in summary.select("fleet").distinct().collect()} == {"F01", "F02"}
    traces = spark.read.parquet(os.path.join(scratch_dir, "rul_aligned_traces"))
    assert traces.select("unit_id").distinct().count() == 2
    assert traces.groupBy("unit_id").agg(F.min("rul").alias("rul")).where("rul <> 0").isEmpty()
    for name in ("cycle_diffs", "rolling_mean", "setting_density", "stage_means_scaled", "unit_sensor_panel"):
        assert not spark.read.parquet(os.path.join(scratch_dir, name)).isEmpty()
