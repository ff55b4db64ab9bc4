"""Interquartile-range fences and outlier flags, fleet-wide per sensor.

Quartiles are exact, found by ranking only the readings near them;
``approx_sensor_quartiles`` needs one pass less. Fences then join back to the readings: the fence table
has one row per fleet and sensor, so it is broadcast and the flagging stays a
map-side step with no shuffle of the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlife.functions.columns import feature_position, ranked, to_long
from runlife.layout import CYCLE, FLEET, SENSORS, UNIT


def _readings_long(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return to_long(rows, [FLEET, UNIT, CYCLE], features)


def sensor_quartiles(rows: DataFrame, features: Sequence[str] = SENSORS, margin: float = 0.001) -> DataFrame:
    """``fleet, feature, q1, q3``: exact quartiles of the non-null readings, interpolated linearly.

    A sketch first gives two readings that stand about ``margin`` of all ranks below and above each
    quartile. Readings outside them are only counted, with the one next to the bracket kept; those
    inside are counted by value and ranked. So a fleet of any size ranks a small part of its readings.
    """
    long = _readings_long(rows, features).where(F.col("value").isNotNull()).select(FLEET, "feature", "value")
    quartiles = [0.25, 0.75]
    probes = [p + side for p in quartiles for side in (-margin, margin)]
    # The sketch's own error is a tenth of the margin; one row per fleet and sensor. With a column for each
    # sensor there are few groups, so that Spark keeps them in memory and need not sort the readings.
    sketches = rows.groupBy(FLEET).agg(*[F.percentile_approx(F.col(c).cast("double"), probes, int(10 / margin)).alias(c) for c in features])
    sketch = to_long(sketches, [FLEET], features).withColumnRenamed("value", "_at")
    value, at = F.col("value"), F.col("_at")
    # Parts 1 and 3 are the brackets; 0, 2 and 4 hold the readings around them.
    part = F.when(value < at[0], 0).when(value <= at[1], 1).when(value < at[2], 2).when(value <= at[3], 3).otherwise(4)
    counted = (
        long.join(F.broadcast(sketch), [FLEET, "feature"])
        .select(FLEET, "feature", "value", part.alias("part"))
        .groupBy(FLEET, "feature", "part", F.when(F.col("part").isin(1, 3), value).alias("inside"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("first"), F.max("value").alias("last"))
    )
    group = Window.partitionBy(FLEET, "feature")
    upto = F.sum("n").over(group.orderBy("part", "inside"))
    # The ranks of a part's first and last reading are known, and no others are needed.
    ends = F.array(
        F.struct(F.col("first").alias("value"), (F.col("upto") - F.col("n") + 1).alias("upto")), F.struct(F.col("last").alias("value"), F.col("upto").alias("upto"))
    )
    ranked_values = (
        counted.select(FLEET, "feature", "n", "first", "last", upto.alias("upto"), F.sum("n").over(group).alias("total"))
        .select(FLEET, "feature", "total", F.inline(ends))
        .select(FLEET, "feature", "total", "value", "upto", F.explode(F.array(*map(F.lit, quartiles))).alias("p"))
        .withColumn("place", (F.col("total") - 1) * F.col("p"))
    )
    below, above = F.floor("place"), F.ceil("place")
    found = ranked_values.groupBy(FLEET, "feature", "p", "place").agg(
        F.min(F.when(F.col("upto") > below, F.col("value"))).alias("below"), F.min(F.when(F.col("upto") > above, F.col("value"))).alias("above")
    )
    quartile = F.when(below == above, F.col("below")).otherwise((above - F.col("place")) * F.col("below") + (F.col("place") - below) * F.col("above"))
    return found.groupBy(FLEET, "feature").agg(*[F.max(F.when(F.col("p") == p, quartile)).alias(name) for p, name in zip(quartiles, ("q1", "q3"))])


def approx_sensor_quartiles(
    rows: DataFrame, features: Sequence[str] = SENSORS, accuracy: int = 10000
) -> DataFrame:
    """``fleet, feature, q1_approx, q3_approx`` from a fixed-size quantile sketch.

    Each result is an actual reading whose rank is within about n / accuracy
    of the exact one, whatever the number of readings.
    """
    q = F.percentile_approx("value", [0.25, 0.75], accuracy)
    return (
        _readings_long(rows, features)
        .where(F.col("value").isNotNull())
        .groupBy(FLEET, "feature")
        .agg(q.alias("_q"))
        .select(FLEET, "feature", F.col("_q")[0].alias("q1_approx"), F.col("_q")[1].alias("q3_approx"))
    )


def iqr_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """``fleet, feature, q1, q3, iqr, lower, upper`` with lower/upper = q -/+ k * iqr."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        FLEET,
        "feature",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def _with_fences(long: DataFrame, fences: DataFrame) -> DataFrame:
    # One row per fleet and sensor: bounded by the fleet dimension, so broadcast.
    small = F.broadcast(fences.select(FLEET, "feature", "lower", "upper"))
    return long.join(small, on=[FLEET, "feature"], how="left")


def outside(value: str = "value") -> Column:
    """Strictly below the lower or above the upper fence."""
    v = F.col(value)
    return (v < F.col("lower")) | (v > F.col("upper"))


def flag_outliers(
    rows: DataFrame, fences: DataFrame, features: Sequence[str] = SENSORS
) -> DataFrame:
    """``fleet, unit_id, cycle, feature, value, is_outlier`` for every non-null reading."""
    long = _readings_long(rows, features).where(F.col("value").isNotNull())
    flagged = _with_fences(long, fences)
    return flagged.select(
        FLEET,
        UNIT,
        CYCLE,
        "feature",
        "value",
        F.coalesce(outside(), F.lit(False)).alias("is_outlier"),
    )


def outlier_summary(
    rows: DataFrame, fences: DataFrame, features: Sequence[str] = SENSORS
) -> DataFrame:
    """``fleet, feature, n_outliers, n_rows`` for every listed sensor, zeros kept.

    ``n_rows`` counts the fleet's rows, null readings included: the long form
    has one row per reading slot, so one aggregate gives both counts.
    """
    flagged = _with_fences(_readings_long(rows, features), fences)
    return flagged.groupBy(FLEET, "feature").agg(
        F.count_if(F.coalesce(outside(), F.lit(False))).cast("bigint").alias("n_outliers"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def outlier_counts(summary: DataFrame) -> DataFrame:
    """``fleet, feature, n_outliers, rank``: most first, ties by sensor number."""
    out = summary.select(FLEET, "feature", "n_outliers")
    return ranked(out, [FLEET], [F.col("n_outliers").desc(), feature_position(F.col("feature")).asc()])


def outlier_percentages(summary: DataFrame) -> DataFrame:
    """``fleet, feature, pct, rank``: share of the fleet's rows that are outliers."""
    pct = F.col("n_outliers") / F.col("n_rows") * F.lit(100.0)
    out = summary.select(FLEET, "feature", pct.alias("pct"))
    return ranked(out, [FLEET], [F.col("pct").desc(), feature_position(F.col("feature")).asc()])


def top_outlier_sensor(counts: DataFrame) -> DataFrame:
    """``fleet, feature, n_outliers`` of each fleet's rank-1 sensor."""
    return counts.where(F.col("rank") == 1).select(FLEET, "feature", "n_outliers")
