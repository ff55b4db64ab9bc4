"""Sensor behaviour across early, mid and late life.

Rows are pooled, so long-lived engines weigh more. Means come from one wide
aggregate per (fleet, stage); everything after it works on a table of at most
fleets x 3 stages x sensors rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlife.functions.columns import feature_position, rank_key, ranked, safe_ratio
from runlife.layout import FLEET, SENSORS, STAGES
from runlife.operators.distributions import histogram

EARLY, MID, LATE = (label for label, _, _ in STAGES)


def _unpivot_small(wide: DataFrame, keys: Sequence[str], features: Sequence[str], name: str) -> DataFrame:
    return wide.select(
        *keys,
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("feature"), F.col(c).alias(name)) for c in features]
            )
        ),
    )


def staged(rows: DataFrame) -> DataFrame:
    """Rows that have a life stage (``with_life_stage`` output)."""
    return rows.where(F.col("life_stage").isNotNull())


def stage_counts(stages: DataFrame) -> DataFrame:
    """``fleet, life_stage, n, rank``: all three stages per fleet, empty ones 0."""
    counts = staged(stages).groupBy(FLEET, "life_stage").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    labels = F.array(*[F.struct(F.lit(s).alias("life_stage"), F.lit(o).alias("stage_order")) for s, o, _ in STAGES])
    grid = stages.select(FLEET).distinct().select(FLEET, F.inline(labels))
    full = grid.join(counts, on=[FLEET, "life_stage"], how="left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    return ranked(full, [FLEET], [F.col("n").desc(), F.col("stage_order").asc()]).select(
        FLEET, "life_stage", "n", "rank"
    )


def stage_means(stages: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """``fleet, life_stage, stage_order, feature, mean`` for stages with rows."""
    wide = staged(stages).groupBy(FLEET, "life_stage", "stage_order").agg(
        *[F.avg(c).alias(c) for c in features]
    )
    return _unpivot_small(wide, [FLEET, "life_stage", "stage_order"], features, "mean")


def stage_means_wide(means: DataFrame) -> DataFrame:
    """``fleet, feature, early_life, mid_life, late_life``: one column per stage."""
    def stage(label: str):
        return F.max(F.when(F.col("life_stage") == label, F.col("mean")))

    return means.groupBy(FLEET, "feature").agg(
        stage(EARLY).alias("early_life"),
        stage(MID).alias("mid_life"),
        stage(LATE).alias("late_life"),
    )


def stage_means_scaled(means: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``fleet, life_stage, stage_order, feature, z`` standardised across stages.

    z = (m - a) / s over the sensor's non-null stage means, with the population
    deviation s; 0 when s <= tolerance * |a|, so a constant sensor scales to 0.
    """
    w = Window.partitionBy(FLEET, "feature")
    a = F.avg("mean").over(w)
    s = F.stddev_pop("mean").over(w)
    out = means.withColumn("_a", a).withColumn("_s", s)
    z = (
        F.when(F.col("mean").isNull(), F.lit(None).cast("double"))
        .when(F.col("_s") <= F.lit(tolerance) * F.abs(F.col("_a")), F.lit(0.0))
        .otherwise(safe_ratio(F.col("mean") - F.col("_a"), F.col("_s")))
    )
    return out.select(FLEET, "life_stage", "stage_order", "feature", z.alias("z"))


def early_late_means(stages: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """``fleet, feature, early_mean, late_mean`` in one pass over the staged rows."""
    rows = staged(stages)
    aggs = []
    for c in features:
        aggs.append(F.avg(F.when(F.col("life_stage") == EARLY, F.col(c))).alias(f"e__{c}"))
        aggs.append(F.avg(F.when(F.col("life_stage") == LATE, F.col(c))).alias(f"l__{c}"))
    wide = rows.groupBy(FLEET).agg(*aggs)
    return wide.select(
        FLEET,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(f"e__{c}").alias("early_mean"),
                        F.col(f"l__{c}").alias("late_mean"),
                    )
                    for c in features
                ]
            )
        ),
    )


def relative_change(early_late: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``fleet, feature, relative_change, rank``: (late - early) / |early|.

    NULL when early is 0 or a mean is NULL; exactly 0 when the change is within
    ``tolerance * |early|``. Ranked by magnitude, NULLs last, ties by number.
    """
    e, l_ = F.col("early_mean"), F.col("late_mean")
    change = (
        F.when(e.isNull() | l_.isNull() | (e == 0), F.lit(None).cast("double"))
        .when(F.abs(l_ - e) <= F.lit(tolerance) * F.abs(e), F.lit(0.0))
        .otherwise(safe_ratio(l_ - e, F.abs(e)))
    )
    out = early_late.select(FLEET, "feature", change.alias("relative_change"))
    return ranked(
        out,
        [FLEET],
        [F.abs(rank_key("relative_change")).desc_nulls_last(), feature_position(F.col("feature")).asc()],
    )


def stage_histograms(stages: DataFrame, feature: str = "sensor_11", bins: int = 30) -> DataFrame:
    """``fleet, life_stage, bin, bin_lo, bin_hi, n``: each stage on its own edges."""
    return histogram(staged(stages), [FLEET, "life_stage"], feature, bins)
