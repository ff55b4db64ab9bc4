"""What a provider's corrections change, engine by engine, and stored tables that follow them.

Stored tables of train engines are partitioned by ``bucket``, a hash of the engine id. A refresh
rewrites only the buckets that hold a changed engine, and copies the other engines' rows there as
they are.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlife.layout import CYCLE, FEATURES, FLEET, UNIT

BUCKETS = 256
# Cycles of one engine that a single task writes.
CYCLES_PER_FILE = 1 << 20


def changed_engines(before: DataFrame, after: DataFrame) -> DataFrame:
    """``unit_id, fleet, n_added, n_removed, n_changed, lifetime_before, lifetime_after`` of engines whose rows differ.

    Rows are matched by engine and cycle and compared on fleet, settings and sensors. An engine's fleet
    is that of its last row in ``after``, or in ``before`` if none is left.
    """
    version = lambda name: F.struct(FLEET, *FEATURES).alias(name)
    both = before.select(UNIT, CYCLE, version("old")).join(after.select(UNIT, CYCLE, version("new")), [UNIT, CYCLE], "full_outer")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    last = lambda present, name: F.max_by(f"{name}.{FLEET}", F.when(present, F.col(CYCLE)))
    return (
        both.groupBy(UNIT)
        .agg(
            F.coalesce(last(new, "new"), last(old, "old")).alias(FLEET),
            F.count_if(~old).alias("n_added"),
            F.count_if(~new).alias("n_removed"),
            F.count_if(old & new & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed"),
            F.max(F.when(old, F.col(CYCLE))).alias("lifetime_before"),
            F.max(F.when(new, F.col(CYCLE))).alias("lifetime_after"),
        )
        .where("n_added + n_removed + n_changed > 0")
    )


def _bucket() -> Column:
    return F.pmod(F.xxhash64(UNIT), F.lit(BUCKETS)).cast("int")


def _write(table: DataFrame, path: str, replace: str) -> None:
    piece = [F.floor(F.col(CYCLE) / CYCLES_PER_FILE)] if CYCLE in table.columns else []
    spread = table.repartition("bucket", *piece)
    spread.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", replace).partitionBy("bucket").parquet(path)


def store_engines(table: DataFrame, path: str) -> None:
    """Write a table of train engines so that single engines can be replaced later."""
    _write(table.withColumn("bucket", _bucket()), path, "static")


def replace_engines(spark: SparkSession, path: str, changed: DataFrame, fresh: DataFrame, staging: str) -> None:
    """Put the rows of ``fresh`` in the place of the stored rows of the ``changed`` engines.

    The new buckets are first written to ``staging``. If the job is lost while they are put in place,
    running it again gives the same table.
    """
    touched = [r.bucket for r in changed.select(_bucket().alias("bucket")).distinct().collect()]  # at most BUCKETS
    if not touched:
        return
    stored = spark.read.parquet(path)
    kept = stored.where(F.col("bucket").isin(touched)).join(changed.select(UNIT), UNIT, "left_anti")
    kept.unionByName(fresh.withColumn("bucket", _bucket())).write.mode("overwrite").option("compression", "zstd").parquet(staging)
    buckets = spark.read.parquet(staging)
    _write(buckets, path, "dynamic")  # buckets without rows here stay as they are
    left = {r.bucket for r in buckets.select("bucket").distinct().collect()}
    for bucket in set(touched) - left:
        # All its engines are gone.
        buckets.drop("bucket").limit(0).write.mode("overwrite").parquet(os.path.join(path, f"bucket={bucket}"))
