"""Known answers on a tiny fleet: 18 rows, three engines, six sensors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runlife.operators import (
    correlation,
    current,
    lifecycle,
    outliers,
    signals,
    stages,
    units,
)
from tests.fleets import tiny_fleet

SIX = [f"sensor_{i}" for i in range(1, 7)]


def approx(x, rel=1e-6, abs_=1e-6):
    return pytest.approx(x, rel=rel, abs=abs_)


@pytest.fixture(scope="module")
def rows(spark):
    return current.current_rows(tiny_fleet(spark)).cache()


def by_feature(df, value="r"):
    return {r["feature"]: r[value] for r in df.collect()}


def test_cycle_count_summary(rows):
    s = lifecycle.cycle_count_summary(lifecycle.cycle_counts(rows)).collect()[0]
    assert (s["count"], s["min"], s["max"]) == (3, 1, 12)
    assert s["mean"] == approx(6.0)
    assert s["std"] == approx(5.567764)
    assert (s["q25"], s["q50"], s["q75"]) == (3.0, 5.0, 8.5)


def test_unit_sensor_stats(rows):
    got = {
        r["unit_id"]: (r["mean"], r["std"])
        for r in units.unit_sensor_stats(rows, SIX).where(F.col("feature") == "sensor_2").collect()
    }
    assert got[1][0] == approx(16.5) and got[1][1] == approx(3.605551)
    assert got[2][0] == approx(23.0) and got[2][1] == approx(1.581139)
    assert got[3][0] == approx(31.0) and got[3][1] is None


def test_initial_condition(rows):
    got = {
        r["unit_id"]: r["mean"]
        for r in units.initial_condition(rows, SIX).where(F.col("feature") == "sensor_2").collect()
    }
    assert got == {1: approx(15.5), 2: approx(23.0), 3: approx(31.0)}


def test_sensor_noise(rows):
    noise = signals.sensor_noise(signals.cycle_diffs(rows, SIX), SIX)
    got = {r["feature"]: (r["n_diffs"], r["noise_std"]) for r in noise.collect()}
    expected = [0, 0, 0, 17.008401, 6.566872, 0]
    for name, want in zip(SIX, expected):
        assert got[name][0] == 15
        assert got[name][1] == approx(want)


def test_rolling_mean(rows):
    out = {(r["unit_id"], r["cycle"]): r["rolling_mean"] for r in signals.rolling_mean(rows, "sensor_2").collect()}
    assert out[(1, 6)] == approx(15.5)
    assert out[(1, 7)] == approx(16.5)
    assert out[(1, 8)] == approx(17.5)
    assert sum(v is not None for v in out.values()) == 3


def test_stage_counts_and_means(rows):
    staged = lifecycle.with_life_stage(rows)
    counts = {r["life_stage"]: r["n"] for r in stages.stage_counts(staged).collect()}
    assert counts == {"Early-life": 3, "Mid-life": 10, "Late-life": 5}
    means = stages.stage_means(staged, SIX).where(F.col("feature") == "sensor_2")
    got = {r["life_stage"]: r["mean"] for r in means.collect()}
    assert got == {"Early-life": approx(14.666667), "Mid-life": approx(18.1), "Late-life": approx(23.8)}


def test_stage_means_scaled(rows):
    scaled = stages.stage_means_scaled(stages.stage_means(lifecycle.with_life_stage(rows), SIX))
    z = {(r["feature"], r["life_stage"]): r["z"] for r in scaled.collect()}
    assert z[("sensor_2", "Early-life")] == approx(-1.112070)
    assert z[("sensor_2", "Mid-life")] == approx(-0.200586)
    assert z[("sensor_2", "Late-life")] == approx(1.312656)
    assert [z[("sensor_1", s)] for s in ("Early-life", "Mid-life", "Late-life")] == [0.0, 0.0, 0.0]


def test_relative_change(rows):
    rc = stages.relative_change(stages.early_late_means(lifecycle.with_life_stage(rows), SIX))
    got = by_feature(rc, "relative_change")
    expected = [0.0, 0.622727, -0.258491, 0.0, 38.1, None]
    for name, want in zip(SIX, expected):
        assert got[name] == (None if want is None else approx(want))


def test_corr_with_rul(rows):
    corr = correlation.corr_with_rul(lifecycle.train_rul(rows), SIX)
    got = by_feature(corr)
    expected = [None, -0.918854, 0.918854, 0.054568, -0.449233, None]
    for name, want in zip(SIX, expected):
        assert got[name] == (None if want is None else approx(want))
    ranks = {r["feature"]: r["rank"] for r in corr.collect()}
    assert ranks["sensor_1"] > 4 and ranks["sensor_6"] > 4


def test_high_abs_pairs(rows):
    pairs = correlation.corr_pairs(rows, SIX)
    strong = [(r["feature_a"], r["feature_b"], r["r"]) for r in correlation.high_abs_pairs(pairs).collect()]
    assert strong == [("sensor_2", "sensor_3", approx(-1.0))]
    assert correlation.high_positive_pairs(pairs).count() == 0


def test_corr_matrix_is_symmetric_with_unit_diagonal(rows):
    m = {(r["feature_a"], r["feature_b"]): r["r"] for r in correlation.corr_matrix(rows, SIX).collect()}
    assert len(m) == 36
    for (a, b), r in m.items():
        assert m[(b, a)] == r
    assert m[("sensor_2", "sensor_2")] == 1.0
    assert m[("sensor_1", "sensor_1")] is None


def test_quartiles_and_outliers(rows):
    q = outliers.sensor_quartiles(rows, SIX)
    got = {r["feature"]: (r["q1"], r["q3"]) for r in q.collect()}
    assert got["sensor_2"] == (approx(15.25), approx(22.0))
    assert got["sensor_4"] == (5.0, 5.0)
    assert got["sensor_5"] == (approx(5.25), approx(60.25))
    summary = outliers.outlier_summary(rows, outliers.iqr_fences(q), SIX)
    counts = {r["feature"]: r["n_outliers"] for r in outliers.outlier_counts(summary).collect()}
    assert [counts[s] for s in SIX] == [0, 0, 0, 1, 1, 0]
    top = outliers.top_outlier_sensor(outliers.outlier_counts(summary)).collect()[0]
    assert top["feature"] == "sensor_4"
