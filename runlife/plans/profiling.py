"""Data-quality reports over stored telemetry, repeats included, per fleet and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlife.layout import FEATURES, LAYOUT, POSITION, SENSORS, dtype_of
from runlife.operators import current, lifecycle, profile, traces
from runlife.plans.base import load_current, load_current_train
from runlife.plans.sql import CURRENT_ROWS_SQL
from runlife.sources.tables import read_engine_cycles


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts per fleet and split."""
    return profile.table_shape(read_engine_cycles(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-null count of each layout column per fleet and split."""
    return profile.column_profile(read_engine_cycles(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per layout column, fleet and split."""
    return profile.null_counts(read_engine_cycles(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-null values per layout column, fleet and split."""
    return profile.distinct_counts(read_engine_cycles(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct counts per layout column, fleet and split."""
    return profile.approx_distinct_counts(read_engine_cycles(spark, root))


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Layout columns holding a single non-null value per fleet and split."""
    return profile.constant_columns(read_engine_cycles(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated copy of a reading after its first occurrence."""
    return current.duplicate_rows(read_engine_cycles(spark, root))


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape, null, distinct and constancy profile of every layout column."""
    return profile.data_quality_profile(read_engine_cycles(spark, root))


def cycle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of current rows of each train engine."""
    return lifecycle.cycle_counts(load_current_train(spark, root))


def cycle_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of train engines' cycle counts per fleet."""
    return lifecycle.cycle_count_summary(cycle_counts(spark, root))


def multi_unit_traces(
    spark: SparkSession, root: str, unit_ids=None, features=tuple(SENSORS)
) -> DataFrame:
    """Every sensor's series for a chosen set of engines.

    Without a list, each fleet's longest-lived train engine is chosen.
    """
    rows = load_current(spark, root)
    chosen = traces.longest_engines(load_current_train(spark, root)) if unit_ids is None else list(unit_ids)
    return traces.multi_unit_traces(rows, chosen, list(features))


def unit_trace(
    spark: SparkSession, root: str, unit_id: int = 9000000001, feature: str = "sensor_8"
) -> DataFrame:
    """One engine's series of one feature over its cycles."""
    return traces.unit_trace(load_current(spark, root), unit_id, feature)


def _layout_value(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


_RAW_LONG = "\nUNION ALL\n".join(
    f"SELECT fleet, split, '{c}' AS feature, {POSITION[c]} AS position, '{dtype_of(c)}' AS dtype, "
    f"{_layout_value(c)} AS value FROM engine_cycles"
    for c in LAYOUT
)

_PROFILE = f"""
raw_long AS ({_RAW_LONG}),
prof AS (
  SELECT fleet, split, CAST(position AS INTEGER) AS position, feature, dtype,
         CAST(count(*) AS BIGINT) AS n_rows, CAST(count(value) AS BIGINT) AS n_non_null,
         CAST(count(*) - count(value) AS BIGINT) AS n_null,
         CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
  FROM raw_long GROUP BY fleet, split, position, feature, dtype
)"""

TABLE_SHAPE_SQL = """
SELECT fleet, split, CAST(count(*) AS BIGINT) AS n_rows, CAST(26 AS INTEGER) AS n_columns
FROM engine_cycles GROUP BY fleet, split
"""

COLUMN_PROFILE_SQL = f"WITH {_PROFILE} SELECT fleet, split, position, feature, dtype, n_non_null FROM prof"
NULL_COUNTS_SQL = f"WITH {_PROFILE} SELECT fleet, split, feature, n_null FROM prof"
DISTINCT_COUNTS_SQL = f"WITH {_PROFILE} SELECT fleet, split, feature, n_distinct FROM prof"
CONSTANT_COLUMNS_SQL = f"WITH {_PROFILE} SELECT fleet, split, feature, position FROM prof WHERE n_distinct = 1"
DATA_QUALITY_PROFILE_SQL = f"""
WITH {_PROFILE}
SELECT fleet, split, position, feature, dtype, n_rows, n_non_null, n_null, n_distinct,
       n_distinct = 1 AS is_constant
FROM prof
"""

_ROW_COLUMNS = ["fleet", "split"] + LAYOUT
DUPLICATE_ROWS_SQL = f"""
WITH numbered AS (
  SELECT {", ".join(_ROW_COLUMNS)},
         row_number() OVER (PARTITION BY {", ".join(_ROW_COLUMNS)}) AS copy_no
  FROM engine_cycles
)
SELECT fleet, split, unit_id, cycle, {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in FEATURES)}
FROM numbered WHERE copy_no > 1
"""

CYCLE_COUNTS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT arg_max(fleet, cycle) AS fleet, unit_id, CAST(count(*) AS BIGINT) AS n_cycles FROM train_rows GROUP BY unit_id
"""

CYCLE_COUNT_SUMMARY_SQL = f"""
WITH {CURRENT_ROWS_SQL},
counts AS (SELECT arg_max(fleet, cycle) AS fleet, unit_id, count(*) AS n_cycles FROM train_rows GROUP BY unit_id)
SELECT fleet, CAST(count(n_cycles) AS BIGINT) AS count, avg(n_cycles) AS mean, stddev_samp(n_cycles) AS std,
       CAST(min(n_cycles) AS BIGINT) AS min, quantile_cont(n_cycles, 0.25) AS q25,
       quantile_cont(n_cycles, 0.5) AS q50, quantile_cont(n_cycles, 0.75) AS q75,
       CAST(max(n_cycles) AS BIGINT) AS max
FROM counts GROUP BY fleet
"""

UNIT_TRACE_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT cycle, sensor_8 AS value FROM current_rows WHERE unit_id = 9000000001
"""
