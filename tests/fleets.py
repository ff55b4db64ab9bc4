"""Small telemetry tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from runlife.layout import FEATURES
from runlife.sources.tables import reading_schema

T0 = dt.datetime(2024, 1, 1)


def reading(unit, cycle, fleet="F01", split="train", at=None, **values) -> tuple:
    feats = [values.get(c) for c in FEATURES]
    recorded = T0 + dt.timedelta(hours=cycle)
    ingested = at or recorded + dt.timedelta(minutes=5)
    return (unit, cycle, fleet, split, *feats, recorded, ingested)


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, reading_schema())


def tiny_fleet_rows() -> list[tuple]:
    """Units 1, 2 and 3 with cycles 1-12, 1-5 and 1; six sensors with known answers."""
    rows = []
    for unit, n in [(1, 12), (2, 5), (3, 1)]:
        for cycle in range(1, n + 1):
            s2 = 10.0 * unit + cycle
            rows.append(
                reading(
                    unit,
                    cycle,
                    setting_1=0.0,
                    setting_2=0.0,
                    setting_3=100.0,
                    sensor_1=518.67,
                    sensor_2=s2,
                    sensor_3=100.0 - 2 * s2,
                    sensor_4=50.0 if (unit, cycle) == (1, 7) else 5.0,
                    sensor_5=float(cycle * cycle),
                    sensor_6=0.0,
                )
            )
    return rows


def tiny_fleet(spark: SparkSession) -> DataFrame:
    return frame(spark, tiny_fleet_rows())
