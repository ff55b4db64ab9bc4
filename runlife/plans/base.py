"""Loading steps shared by the named reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlife.layout import SPLIT, TEST, TRAIN
from runlife.operators.current import current_rows
from runlife.session import shared_dir
from runlife.sources.tables import read_engine_cycles


def load_current(spark: SparkSession, root: str) -> DataFrame:
    """Current readings of every engine stored under ``root``."""
    return current_rows(read_engine_cycles(spark, root))


def load_current_train(spark: SparkSession, root: str) -> DataFrame:
    """Current readings of engines run to failure."""
    return load_current(spark, root).where(F.col(SPLIT) == TRAIN)


def load_current_test(spark: SparkSession, root: str) -> DataFrame:
    """Current readings of engines cut off before failure."""
    return load_current(spark, root).where(F.col(SPLIT) == TEST)


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written as a table in the shared folder and reread, for reports that need them several times."""
    path = shared_dir(rows.sparkSession, f"report-table-{uuid.uuid4().hex}")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)
