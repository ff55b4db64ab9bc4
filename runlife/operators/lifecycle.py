"""Engine lifetimes, cycle counts, remaining useful life and life stages.

Train engines run until failure, so an engine's largest current cycle is its
failure cycle. Lifetimes come from an aggregate (partially combined before
the shuffle) or from the balanced block join of ``timeline``; no step sorts a
whole engine in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlife.functions.columns import safe_ratio
from runlife.layout import CYCLE, FEATURES, FLEET, SPLIT, STAGES, TRAIN, UNIT
from runlife.operators.timeline import with_lifetime


def unit_lifetimes(rows: DataFrame) -> DataFrame:
    """``fleet, unit_id, lifetime``: each engine's largest cycle, and the fleet it was in then."""
    last = rows.groupBy(UNIT).agg(F.max_by(FLEET, CYCLE).alias(FLEET), F.max(CYCLE).cast("bigint").alias("lifetime"))
    return last.select(FLEET, UNIT, "lifetime")


def cycle_counts(rows: DataFrame) -> DataFrame:
    """``fleet, unit_id, n_cycles``: each engine's number of rows (gaps not counted), and its last fleet."""
    counts = rows.groupBy(UNIT).agg(F.max_by(FLEET, CYCLE).alias(FLEET), F.count(F.lit(1)).cast("bigint").alias("n_cycles"))
    return counts.select(FLEET, UNIT, "n_cycles")


def count_summary(per_unit: DataFrame, value: str, group: str = FLEET) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear interpolation), max."""
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = per_unit.groupBy(group).agg(
        F.count(value).cast("bigint").alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("bigint").alias("min"),
        q.alias("_q"),
        F.max(value).cast("bigint").alias("max"),
    )
    return out.select(
        group,
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def cycle_count_summary(counts: DataFrame) -> DataFrame:
    """Per fleet summary of the engines' ``n_cycles``."""
    return count_summary(counts, "n_cycles")


def approx_lifetime_summary(lifetimes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count, mean and extremes with approximate lifetime quartiles.

    ``percentile_approx`` keeps a fixed-size sketch per fleet, so the cost does
    not grow with the number of engines; its rank error is about n / accuracy.
    """
    q = F.percentile_approx("lifetime", [0.25, 0.5, 0.75], accuracy)
    return lifetimes.groupBy(FLEET).agg(
        F.count("lifetime").cast("bigint").alias("n"),
        F.avg("lifetime").alias("mean"),
        F.min("lifetime").cast("bigint").alias("min"),
        F.max("lifetime").cast("bigint").alias("max"),
        q[0].cast("bigint").alias("q25"),
        q[1].cast("bigint").alias("q50"),
        q[2].cast("bigint").alias("q75"),
    )


def with_rul(rows: DataFrame) -> DataFrame:
    """Add ``lifetime`` and ``rul = lifetime - cycle`` (uncapped; 0 at failure)."""
    out = with_lifetime(rows)
    return out.withColumn("rul", (F.col("lifetime") - F.col(CYCLE)).cast("bigint"))


def train_rul(train_rows: DataFrame) -> DataFrame:
    """Every train reading with its remaining useful life."""
    return with_rul(train_rows).select(FLEET, UNIT, CYCLE, "rul", *FEATURES)


def stage_columns(progress: Column) -> tuple[Column, Column]:
    """``life_stage`` and ``stage_order`` from progress, bins closed on the right."""
    label, order = None, None
    lower = 0.0
    for i, (name, rank, upper) in enumerate(STAGES):
        # The first bin also includes its lower edge, 0.
        cond = ((progress >= lower) if i == 0 else (progress > lower)) & (progress <= upper)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(rank)) if order is None else order.when(cond, F.lit(rank))
        lower = upper
    return label, order


def with_life_stage(rows: DataFrame, lifetimes: DataFrame | None = None) -> DataFrame:
    """Add ``lifetime``, ``life_progress = cycle / lifetime`` and the life stage.

    Early-life is [0, 0.2], Mid-life (0.2, 0.8], Late-life (0.8, 1]; anything
    else, or a zero lifetime, has no stage.

    Where the rows' ``unit_lifetimes`` are a stored table, pass them: its size is known, so
    Spark sends it to the rows unless it is large, and the rows need no shuffle.
    """
    out = with_lifetime(rows) if lifetimes is None else rows.join(lifetimes.select(UNIT, "lifetime"), UNIT)
    progress = safe_ratio(F.col(CYCLE).cast("double"), F.col("lifetime").cast("double"))
    out = out.withColumn("life_progress", progress)
    label, order = stage_columns(F.col("life_progress"))
    return out.withColumn("life_stage", label).withColumn("stage_order", order)


def life_stages(train_rows: DataFrame) -> DataFrame:
    """``fleet, unit_id, cycle, lifetime, life_progress, life_stage, stage_order``."""
    return with_life_stage(train_rows).select(
        FLEET, UNIT, CYCLE, "lifetime", "life_progress", "life_stage", "stage_order"
    )


def usable_labels(labels: DataFrame) -> DataFrame:
    """One non-null label per engine; repeated label rows count once."""
    return (
        labels.where(F.col("rul").isNotNull())
        .groupBy(UNIT)
        .agg(F.max("rul").cast("bigint").alias("label"))
    )


def test_rul_truth(test_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """True RUL of each test reading: label + (engine's last cycle - cycle).

    The label is attached to the per-block table, so it reaches the rows
    through the balanced (unit_id, block) join.
    """
    out = with_lifetime(test_rows, unit_extra=usable_labels(labels))
    return out.select(
        FLEET,
        UNIT,
        CYCLE,
        (F.col("label") + F.col("lifetime") - F.col(CYCLE)).cast("bigint").alias("rul"),
    )


def file_rul(telemetry: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``rul`` to the typed rows of text files, where an engine is a number within a file.

    In train files an engine's last cycle is its failure; in test files its label counts the
    cycles left after its last one, and ``rul`` is null for an engine without a label.
    """
    engine = F.struct("file_name", "unit_no")
    # A label line gives one label, but a file may have landed under two addresses.
    label = labels.groupBy(F.struct(F.col("test_file").alias("file_name"), "unit_no").alias("_engine")).agg(F.max("rul").alias("_label"))
    out = with_lifetime(telemetry.withColumn("_engine", engine), "_engine", name="_last", unit_extra=label, extra_how="left")
    left = F.when(F.col(SPLIT) == TRAIN, F.lit(0)).otherwise(F.col("_label"))
    return out.select(*telemetry.columns, (F.col("_last") - F.col(CYCLE) + left).cast("bigint").alias("rul"))
