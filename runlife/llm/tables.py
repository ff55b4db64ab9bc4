"""Intermediate results as tables in the shared folder."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from runlife.session import shared_dir

_noted: list[list[str]] = []


def written(rows: DataFrame) -> DataFrame:
    """The rows, written as a compressed table and reread.

    This cuts the lineage as a checkpoint does, on half the disk, and Spark knows the
    table's size when it plans a join with it.
    """
    path = shared_dir(rows.sparkSession, f"corpus-table-{uuid.uuid4().hex}")
    for paths in _noted:
        paths.append(path)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this run has written, wherever the shared folder is."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@contextlib.contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables written inside once it ends; results must have been stored by then."""
    paths: list[str] = []
    _noted.append(paths)
    try:
        yield
    finally:
        _noted.remove(paths)
        for path in paths:
            remove(spark, path)
