"""One table rating every sensor per fleet for choosing prognostic sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlife.layout import FLEET, SENSORS
from runlife.operators import correlation, lifecycle, outliers, signals, stages
from runlife.plans.base import load_current_train, stored


def sensor_health(rows: DataFrame) -> DataFrame:
    """``fleet, feature, is_constant, noise_std, r_rul, n_outliers, relative_change``.

    Each column comes from the operator of its own report on the same current
    train rows: constancy (at most one distinct non-null value), noise of
    cycle-to-cycle changes, correlation with RUL, outlier count and relative
    change from early to late life.
    """
    spread = rows.groupBy(FLEET).agg(
        *[F.min(c).alias(f"lo__{c}") for c in SENSORS], *[F.max(c).alias(f"hi__{c}") for c in SENSORS]
    )
    constant = spread.select(
        FLEET,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.coalesce(F.col(f"lo__{c}") == F.col(f"hi__{c}"), F.lit(True)).alias("is_constant"),
                    )
                    for c in SENSORS
                ]
            )
        ),
    )
    noise = signals.sensor_noise(signals.cycle_diffs(rows)).select(FLEET, "feature", "noise_std")
    r_rul = correlation.corr_with_rul(lifecycle.train_rul(rows)).select(FLEET, "feature", F.col("r").alias("r_rul"))
    fences = outliers.iqr_fences(outliers.sensor_quartiles(rows))
    counts = outliers.outlier_summary(rows, fences).select(FLEET, "feature", "n_outliers")
    change = stages.relative_change(stages.early_late_means(lifecycle.with_life_stage(rows))).select(
        FLEET, "feature", "relative_change"
    )
    keys = [FLEET, "feature"]
    return (
        constant.join(noise, keys, "left")
        .join(r_rul, keys, "left")
        .join(counts, keys, "left")
        .join(change, keys, "left")
        .select(FLEET, "feature", "is_constant", "noise_std", "r_rul", "n_outliers", "relative_change")
    )


def sensor_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Constancy, noise, link to RUL, outliers and drift of every sensor per fleet."""
    return sensor_health(stored(load_current_train(spark, root)))
