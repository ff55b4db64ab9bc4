"""Readers for the stored tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``. Readers select the
columns they need by name so that Catalyst prunes the scan and pushes filters
into it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from runlife.layout import FEATURES, READING_COLUMNS

ENGINE_CYCLES = "engine_cycles"
RUL_LABELS = "rul_labels"
CYCLE_CORRECTIONS = "cycle_corrections"
LANDED_LINES = "landed_lines"
FLEETS = "fleets"


def reading_schema() -> T.StructType:
    """Explicit schema of a stored telemetry reading."""
    fields = [
        T.StructField("unit_id", T.LongType()),
        T.StructField("cycle", T.LongType()),
        T.StructField("fleet", T.StringType()),
        T.StructField("split", T.StringType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in FEATURES]
    fields += [
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
    return T.StructType(fields)


def landed_schema() -> T.StructType:
    """Explicit schema of landed text lines."""
    return T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
            T.StructField("landed_at", T.TimestampNTZType()),
        ]
    )


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """Path of a table for a stream, which then takes a single file as well as a folder of files.

    A stream refuses the plain path of a file; it lists whatever a pattern matches.
    """
    return f"{table_path(root, name)[:-1]}[t]"


def read_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_engine_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Raw telemetry deliveries, repeats and re-sent keys included."""
    return read_table(spark, root, ENGINE_CYCLES, READING_COLUMNS)


def read_rul_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUL_LABELS, ["unit_id", "fleet", "rul", "issued_at"])


def read_cycle_corrections(spark: SparkSession, root: str) -> DataFrame:
    cols = ["change_seq", "op", "changed_at", "unit_id", "cycle", "fleet", "split"] + FEATURES
    return read_table(spark, root, CYCLE_CORRECTIONS, cols)


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDED_LINES, ["file_name", "line_no", "line", "landed_at"])


def read_fleets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLEETS)
