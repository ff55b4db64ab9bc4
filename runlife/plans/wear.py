"""Reports on wear: trends and onset within engines, regimes taken out, and survival of fleets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlife.layout import SENSORS, SPLIT, TRAIN
from runlife.operators import alarms, lifecycle, regimes, wear
from runlife.plans.base import load_current, load_current_train, stored
from runlife.plans.sql import CURRENT_ROWS_SQL, LIFE_STAGES_SQL, pearson_sql, rank_sql, unpivot_sql
from runlife.session import shared_dir
from runlife.sources.tables import read_fleets


def sensor_trend_slopes(spark: SparkSession, root: str) -> DataFrame:
    """Trend of every sensor over each train engine's late life, strongest first."""
    return wear.trend_slopes(lifecycle.with_life_stage(load_current_train(spark, root)))


def lifetime_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of each fleet's engines that outlive each cycle, running engines included."""
    return wear.survival_curve(load_current(spark, root))


def regime_normalised_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Every reading standardised within its operating regime."""
    shared_dir(spark)  # reliable checkpoints need the shared folder
    rows = stored(load_current(spark, root))
    clusters, _ = regimes.operating_regimes(rows, read_fleets(spark, root))
    return regimes.normalised_sensors(rows, clusters)


def sensor_change_points(spark: SparkSession, root: str) -> DataFrame:
    """When each sensor of a train engine leaves its healthy level."""
    train = stored(regime_normalised_sensors(spark, root).where(F.col(SPLIT) == TRAIN))
    return wear.change_points(train, lifecycle.unit_lifetimes(train))


def wear_alarms(spark: SparkSession, root: str) -> DataFrame:
    """First cycle at which each sensor shows an engine to be worn, for failed and running engines."""
    readings = stored(regime_normalised_sensors(spark, root))
    lifetimes = stored(lifecycle.unit_lifetimes(readings.where(F.col(SPLIT) == TRAIN)))
    return alarms.wear_alarms(readings, alarms.healthy_fences(stored(alarms.healthy_rows(readings, lifetimes))))


def initial_condition_vs_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Whether an engine's starting condition foretells how long it lasts."""
    train = stored(regime_normalised_sensors(spark, root).where(F.col(SPLIT) == TRAIN))
    return wear.start_and_lifetime(train, lifecycle.unit_lifetimes(train))


def train_test_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far each sensor's test readings depart from the train readings."""
    return wear.train_test_shift(stored(regime_normalised_sensors(spark, root)))


def missing_cycle_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The gaps in every engine's history."""
    return wear.missing_cycles(load_current(spark, root))


_LATE = f"WITH {CURRENT_ROWS_SQL}, {LIFE_STAGES_SQL}, late AS (SELECT * FROM stages WHERE life_stage = 'Late-life')"

SENSOR_TREND_SLOPES_SQL = f"""
{_LATE},
long AS ({unpivot_sql("late", "unit_id, fleet, cycle", SENSORS)}),
trends AS (
  SELECT arg_max(fleet, cycle) AS fleet, unit_id, feature, count(value) AS n_readings,
         CASE WHEN count(value) < 2 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE regr_slope(value, cycle) END AS slope,
         CASE WHEN count(value) > 1 THEN {pearson_sql("value", "CAST(cycle AS DOUBLE)")} END AS r
  FROM long GROUP BY unit_id, feature
)
SELECT *, {rank_sql("unit_id", "round(abs(r), 6) DESC NULLS LAST, CAST(substr(feature, 8) AS INTEGER)")} AS rank FROM trends
"""

LIFETIME_SURVIVAL_SQL = f"""
WITH {CURRENT_ROWS_SQL},
engines AS (SELECT max(cycle) AS duration, arg_max(fleet, cycle) AS fleet, arg_max(split, cycle) AS split FROM current_rows GROUP BY unit_id),
failures AS (SELECT fleet, duration AS cycle, count(*) AS n_failed FROM engines WHERE split = 'train' GROUP BY fleet, duration),
risk AS (
  SELECT f.fleet, f.cycle, (SELECT count(*) FROM engines e WHERE e.fleet = f.fleet AND e.duration >= f.cycle) AS n_at_risk, f.n_failed
  FROM failures f
)
SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY fleet ORDER BY cycle) AS survival FROM risk
"""

MISSING_CYCLE_RANGES_SQL = f"""
WITH {CURRENT_ROWS_SQL},
steps AS (
  SELECT unit_id, cycle, greatest(coalesce(lag(cycle) OVER (PARTITION BY unit_id ORDER BY cycle), 0), 0) AS before FROM current_rows
),
last AS (SELECT unit_id, arg_max(fleet, cycle) AS fleet, arg_max(split, cycle) AS split FROM current_rows GROUP BY unit_id)
SELECT fleet, split, unit_id, before + 1 AS first_missing, cycle - 1 AS last_missing, cycle - 1 - before AS n_missing
FROM steps JOIN last USING (unit_id) WHERE cycle > before + 1
"""
