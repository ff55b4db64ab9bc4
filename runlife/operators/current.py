"""Current readings: collapse repeated deliveries, list conflicts, apply corrections.

Every analysis runs on the current rows: one reading per (unit_id, cycle), the
one delivered last. The collapse shuffles once on the (unit_id, cycle) key,
which has no hot values: even an engine holding a third of the table spreads
its cycles over every partition.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlife.functions.columns import nan_to_null
from runlife.layout import (
    CYCLE,
    FEATURES,
    FLEET,
    INGESTED_AT,
    LAYOUT,
    READING_COLUMNS,
    RECORDED_AT,
    SPLIT,
    TRAIN,
    UNIT,
)

KEY = [UNIT, CYCLE]
# Columns that make up one version of a reading, besides its arrival time.
VERSION_COLUMNS = [FLEET, SPLIT] + FEATURES + [RECORDED_AT]


def current_rows(readings: DataFrame) -> DataFrame:
    """One row per (unit_id, cycle): the version with the latest ``ingested_at``.

    Exact repeats count once. A key whose rows at its latest ``ingested_at``
    still differ is left out, since no version can be called current. NaN
    readings become NULL.

    The rows are hash-partitioned once on the key, spread evenly because it has no hot
    values, and sorted once by arrival within it; both windows below share that order, so
    a task sorts no more than the readings themselves.
    """
    clean = readings.where(F.col(INGESTED_AT).isNotNull()).select(
        F.col(UNIT),
        F.col(CYCLE),
        F.col(FLEET),
        F.col(SPLIT),
        *[nan_to_null(c).alias(c) for c in FEATURES],
        F.col(RECORDED_AT),
        F.col(INGESTED_AT),
    )
    arrival = Window.partitionBy(*KEY).orderBy(INGESTED_AT)
    before = lambda c: F.lag(c).over(arrival)
    equal = reduce(and_, [before(c).eqNullSafe(F.col(c)) for c in VERSION_COLUMNS])
    marked = clean.select(
        "*",
        F.coalesce((before(INGESTED_AT) == F.col(INGESTED_AT)) & ~equal, F.lit(False)).alias("_differs"),
        F.lead(INGESTED_AT).over(arrival).isNull().alias("_last"),
    )
    together = arrival.rangeBetween(Window.currentRow, Window.currentRow)
    checked = marked.withColumn("_mixed", F.max("_differs").over(together))
    return checked.where(F.col("_last") & ~F.col("_mixed")).select(*READING_COLUMNS)


def current_train_rows(readings: DataFrame) -> DataFrame:
    """Current rows of engines run to failure."""
    return current_rows(readings).where(F.col(SPLIT) == TRAIN)


def key_conflicts(readings: DataFrame) -> DataFrame:
    """Keys delivered more than once, with the number of distinct versions.

    Versions compare every column but ``ingested_at``; grouping treats NULL as
    equal to NULL and NaN as equal to NaN. The first aggregate collapses equal
    versions (partially, before its shuffle); the second counts them per key.
    """
    version_cols = [c for c in READING_COLUMNS if c != INGESTED_AT]
    versions = readings.groupBy(*version_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(INGESTED_AT).alias("first"),
        F.max(INGESTED_AT).alias("last"),
    )
    return (
        versions.groupBy(*KEY)
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_versions"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def duplicate_rows(readings: DataFrame) -> DataFrame:
    """Every repeated copy of a reading after its first occurrence.

    Rows compare on fleet, split and the 26 layout columns. A group of n equal
    rows yields n - 1 copies: one aggregate counts the groups, and only groups
    with repeats are expanded again. NaN is reported as NULL.
    """
    cols = [FLEET, SPLIT] + LAYOUT
    counted = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    copies = counted.select(
        "*", F.explode(F.array_repeat(F.lit(0), (F.col("_n") - 1).cast("int"))).alias("_copy")
    )
    return copies.select(
        F.col(FLEET),
        F.col(SPLIT),
        F.col(UNIT),
        F.col(CYCLE),
        *[nan_to_null(c).alias(c) for c in FEATURES],
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the largest ``change_seq`` per (unit_id, cycle).

    Changes delivered twice carry the same ``change_seq`` and equal values, so
    taking the maximum also counts each of them once.
    """
    payload = [F.col("change_seq"), F.col("op"), F.col("changed_at"), F.col(FLEET), F.col(SPLIT)]
    payload += [nan_to_null(c).alias(c) for c in FEATURES]
    return changes.groupBy(*KEY).agg(F.max(F.struct(*payload)).alias("chg")).select(
        *KEY, "chg.*"
    )


def merge_corrections(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log to current rows as upserts and deletes.

    ``upsert`` replaces the reading's fleet, split, settings and sensors (a NULL
    stays NULL) or adds the key; ``delete`` withdraws it. ``recorded_at`` and
    ``ingested_at`` come from the current row and ``changed_at`` from the change.
    A full outer join on the key, hash-partitioned on both sides, applies it;
    applying the same log twice gives the same table.
    """
    last = latest_changes(changes).alias("c")
    cur = current.alias("r")
    joined = cur.join(last, on=KEY, how="full_outer")
    is_upsert = F.col("c.op") == F.lit("upsert")
    has_change = F.col("c.change_seq").isNotNull()

    def pick(c: str):
        return F.when(is_upsert, F.col(f"c.{c}")).otherwise(F.col(f"r.{c}")).alias(c)

    return joined.where(~has_change | is_upsert).select(
        *KEY,
        pick(FLEET),
        pick(SPLIT),
        *[pick(c) for c in FEATURES],
        F.col(f"r.{RECORDED_AT}").alias(RECORDED_AT),
        F.col(f"r.{INGESTED_AT}").alias(INGESTED_AT),
        F.col("c.changed_at").alias("changed_at"),
    )
