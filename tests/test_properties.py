"""Properties: order and partitioning do not matter, counts add up, plans stay on the JVM."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlife.operators import correlation, current, lifecycle, outliers, stages
from runlife.plans import  life_study
from tests.fleets import frame, reading, tiny_fleet_rows

SIX = [f"sensor_{i}" for i in range(1, 7)]


def _reports(rows):
    staged = lifecycle.with_life_stage(rows)
    return {
        "corr": correlation.corr_with_rul(lifecycle.train_rul(rows), SIX),
        "stages": stages.stage_counts(staged),
        "change": stages.relative_change(stages.early_late_means(staged, SIX)),
    }


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = tiny_fleet_rows()
    shuffled = list(rows)
    random.Random(11).shuffle(shuffled)
    a = _reports(current.current_rows(frame(spark, rows).coalesce(1)))
    b = _reports(current.current_rows(frame(spark, shuffled).repartition(7)))
    def rounded(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    for name in a:
        assert rounded(a[name]) == rounded(b[name]), name


def test_counts_add_up_and_rul_reaches_zero(spark):
    rows = current.current_rows(frame(spark, tiny_fleet_rows()))
    staged = lifecycle.with_life_stage(rows)
    assert sum(r["n"] for r in stages.stage_counts(staged).collect()) == staged.where("life_stage IS NOT NULL").count()
    mins = lifecycle.train_rul(rows).groupBy("unit_id").agg(F.min("rul").alias("m")).collect()
    assert {r["m"] for r in mins} == {0}


def test_gaps_count_rows_but_lifetime_is_last_cycle(spark):
    rows = current.current_rows(frame(spark, [reading(4, c, sensor_2=1.0) for c in (1, 2, 5)]))
    assert lifecycle.cycle_counts(rows).collect()[0]["n_cycles"] == 3
    assert lifecycle.unit_lifetimes(rows).collect()[0]["lifetime"] == 5


def test_pairs_follow_sensor_number_not_name(spark):
    rows = [reading(1, c, sensor_2=float(c), sensor_10=float(c * c)) for c in range(1, 9)]
    pairs = correlation.corr_pairs(current.current_rows(frame(spark, rows)), ["sensor_2", "sensor_10"]).collect()
    assert [(r["feature_a"], r["feature_b"]) for r in pairs] == [("sensor_2", "sensor_10")]


def test_ties_rank_by_feature_position_and_nulls_last(spark):
    rows = [reading(1, c, sensor_3=1.0, sensor_1=2.0, sensor_2=float(c)) for c in range(1, 6)]
    ranked = correlation.corr_with_rul(lifecycle.train_rul(current.current_rows(frame(spark, rows))), ["sensor_1", "sensor_2", "sensor_3"])
    order = [r["feature"] for r in ranked.orderBy("rank").collect()]
    assert order == ["sensor_2", "sensor_1", "sensor_3"]


def test_only_the_block_table_is_shuffled_by_engine_alone(spark, data_dir):
    df = life_study.cycle_diffs(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(unit_id#" in line:
            keys = line.split("hashpartitioning(")[1].split("), ")[0].split(", ")[:-1]
            if len(keys) == 1:
                # The only engine-keyed shuffle carries the per-block counts table.
                assert any("_n#" in l or "_blk" in l for l in lines[i : i + 4])


@pytest.mark.parametrize("margin", [0.001, 0.1])
def test_quartiles_equal_a_full_sort(spark, margin):
    rng = random.Random(8)
    groups = {f"F{n}": [rng.choice([rng.gauss(0, 1), 0.5, -3.0]) for _ in range(n)] for n in (1, 2, 3, 4, 5, 6, 7, 401, 402, 403, 5000)}
    groups["same"] = [2.5] * 700
    rows = [(fleet, i, 1, x, None) for fleet, values in groups.items() for i, x in enumerate(values)]
    table = spark.createDataFrame(rows, "fleet string, unit_id long, cycle long, sensor_1 double, sensor_2 double")
    got = {r.fleet: (r.q1, r.q3) for r in outliers.sensor_quartiles(table, ["sensor_1", "sensor_2"], margin).collect()}
    assert got == {fleet: pytest.approx(tuple(np.quantile(values, [0.25, 0.75]))) for fleet, values in groups.items()}
