"""What the operators on texts and vectors ask of Spark's Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from runlife import session

BATCH_BYTES = "4m"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship(spark: SparkSession) -> None:
    """Make this package importable in the workers, and have them get rows in batches of bounded size.

    By default a batch of long texts grows to 64 MB, which the executor and its worker both hold,
    in each task. A limit that the session has already stays.
    """
    session.ship(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
