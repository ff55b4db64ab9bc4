"""Engines that change fleets, tables in several files and readings that arrive out of order."""

from __future__ import annotations

import os

import pytest

from runlife.operators.lifecycle import cycle_counts, unit_lifetimes
from runlife.operators.units import initial_condition, unit_sensor_means


def test_an_engine_in_two_fleets_has_one_row(spark):
    rows = spark.createDataFrame([(7, 1, "F01", 2.0), (7, 2, "F02", 4.0), (7, 12, "F02", 9.0)], "unit_id long, cycle long, fleet string, sensor_1 double")
    assert [tuple(r) for r in unit_lifetimes(rows).collect()] == [("F02", 7, 12)]
    assert [tuple(r) for r in cycle_counts(rows).collect()] == [("F02", 7, 3)]
    assert [tuple(r) for r in unit_sensor_means(rows, ["sensor_1"]).collect()] == [("F02", 7, "sensor_1", 5.0)]
    assert [tuple(r) for r in initial_condition(rows, ["sensor_1"]).collect()] == [("F02", 7, "sensor_1", 3.0)]


@pytest.fixture(scope="module", params=["one file", "folder"])
def stored(request, spark, data_dir, tmp_path_factory):
    """The small tables, with the two that streams read as one file each or as folders of files."""
    if request.param == "one file":
        return f"{data_dir}/sf0.001"
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("engine_cycles", "landed_lines"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root
