"""Noise, smoothing, operating-setting and life-stage reports over train readings.

Each report is a function of ``(spark, root)`` returning a lazy DataFrame.
Lifetimes are always taken on whole engines before any cycle or stage filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlife.functions.columns import to_long
from runlife.layout import FLEET, PANEL_FEATURES, SENSORS, SETTINGS
from runlife.operators import distributions, lifecycle, signals, stages, traces, units
from runlife.plans.base import load_current, load_current_train
from runlife.plans.sql import (
    CURRENT_ROWS_SQL,
    LIFE_STAGES_SQL,
    POSITIONS_SQL,
    histogram_sql,
    kde_sql,
    unpivot_sql,
)


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current train rows with lifetime, life progress and life stage."""
    return lifecycle.with_life_stage(load_current_train(spark, root))


def life_stages(spark: SparkSession, root: str) -> DataFrame:
    """Every train reading placed in its engine's life: progress and stage."""
    return lifecycle.life_stages(load_current_train(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Train readings per life stage and fleet, ranked by count."""
    return stages.stage_counts(staged_rows(spark, root))


def stage_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every sensor in each life stage per fleet."""
    return stages.stage_means(staged_rows(spark, root))


def stage_means_wide(spark: SparkSession, root: str) -> DataFrame:
    """Stage means side by side, one column per stage."""
    return stages.stage_means_wide(stage_means(spark, root))


def stage_means_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Stage means standardised across the stages of each sensor."""
    return stages.stage_means_scaled(stage_means(spark, root))


def early_late_means(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's early-life and late-life mean per fleet."""
    return stages.early_late_means(staged_rows(spark, root))


def relative_change(spark: SparkSession, root: str) -> DataFrame:
    """Signed relative change from early to late life, ranked by magnitude."""
    return stages.relative_change(early_late_means(spark, root))


def stage_histograms(spark: SparkSession, root: str, feature: str = "sensor_11") -> DataFrame:
    """Histogram of one sensor in each life stage, each on its own edges."""
    return stages.stage_histograms(staged_rows(spark, root), feature)


def cycle_diffs(spark: SparkSession, root: str) -> DataFrame:
    """Cycle-to-cycle change of every sensor within each train engine."""
    return signals.cycle_diffs(load_current_train(spark, root))


def sensor_noise(spark: SparkSession, root: str) -> DataFrame:
    """Spread of cycle-to-cycle changes per sensor and fleet, quietest first."""
    return signals.sensor_noise(cycle_diffs(spark, root))


def rolling_mean(spark: SparkSession, root: str, feature: str = "sensor_15") -> DataFrame:
    """Centred ten-cycle moving average of one sensor for every train engine."""
    return signals.rolling_mean(load_current_train(spark, root), feature)


def setting_histograms(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Histogram of each operating setting per fleet, each on its own range."""
    long = to_long(load_current_train(spark, root), [FLEET], SETTINGS)
    return distributions.histogram(long, [FLEET, "feature"], "value", bins)


def setting_density(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Gaussian density of each operating setting per fleet."""
    long = to_long(load_current_train(spark, root), [FLEET], SETTINGS)
    return distributions.kde_curve(long, [FLEET, "feature"], "value", bins)


def unit_sensor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of every sensor for each train engine."""
    return units.unit_sensor_stats(load_current_train(spark, root))


def initial_condition(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Mean of every sensor over each train engine's first ``n`` cycles."""
    return units.initial_condition(load_current_train(spark, root), n=n)


def rul_aligned_traces(
    spark: SparkSession, root: str, unit_ids=None, feature: str = "sensor_21"
) -> DataFrame:
    """Chosen train engines' series of one sensor against cycles to failure.

    Without a list, each fleet's longest-lived train engine is chosen.
    """
    rows = load_current_train(spark, root)
    chosen = traces.longest_engines(rows) if unit_ids is None else list(unit_ids)
    return traces.rul_aligned_traces(rows, chosen, feature)


def unit_sensor_panel(
    spark: SparkSession, root: str, unit_id: int | None = None, features=tuple(PANEL_FEATURES)
) -> DataFrame:
    """Several features of one engine in long form.

    Without an engine, the longest-lived train engine of all fleets is shown.
    """
    rows = load_current(spark, root)
    if unit_id is None:
        chosen = traces.longest_engines(load_current_train(spark, root), per=())
        return traces.unit_sensor_panel(rows, chosen, list(features))
    return traces.unit_sensor_panel(rows, unit_id, list(features))


_SENSOR_LONG = unpivot_sql("train_rows", "fleet, unit_id, cycle", SENSORS)
_ENGINES = "engines AS (SELECT unit_id, arg_max(fleet, cycle) AS fleet FROM train_rows GROUP BY unit_id)"
_STAGES = f"{CURRENT_ROWS_SQL}, {LIFE_STAGES_SQL}"
_STAGE_LONG = unpivot_sql(
    "(SELECT * FROM stages WHERE life_stage IS NOT NULL)", "fleet, life_stage, stage_order", SENSORS
)

LIFE_STAGES_SQL_REPORT = f"""
WITH {_STAGES}
SELECT fleet, unit_id, cycle, lifetime, life_progress, life_stage, stage_order FROM stages
"""

STAGE_COUNTS_SQL = f"""
WITH {_STAGES},
labels(life_stage, stage_order) AS (VALUES ('Early-life', 1), ('Mid-life', 2), ('Late-life', 3)),
grid AS (SELECT f.fleet, l.life_stage, l.stage_order FROM (SELECT DISTINCT fleet FROM stages) f CROSS JOIN labels l),
counts AS (SELECT fleet, life_stage, count(*) AS n FROM stages WHERE life_stage IS NOT NULL GROUP BY fleet, life_stage)
SELECT g.fleet, g.life_stage, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY g.fleet ORDER BY coalesce(c.n, 0) DESC, g.stage_order) AS BIGINT) AS rank
FROM grid g LEFT JOIN counts c USING (fleet, life_stage)
"""

_STAGE_MEANS = f"""{_STAGES},
long AS ({_STAGE_LONG}),
means AS (
  SELECT fleet, life_stage, stage_order, feature, avg(value) AS mean
  FROM long GROUP BY fleet, life_stage, stage_order, feature
)"""

STAGE_MEANS_SQL = f"WITH {_STAGE_MEANS} SELECT * FROM means"

STAGE_MEANS_WIDE_SQL = f"""
WITH {_STAGE_MEANS}
SELECT fleet, feature,
       max(CASE WHEN life_stage = 'Early-life' THEN mean END) AS early_life,
       max(CASE WHEN life_stage = 'Mid-life' THEN mean END) AS mid_life,
       max(CASE WHEN life_stage = 'Late-life' THEN mean END) AS late_life
FROM means GROUP BY fleet, feature
"""

STAGE_MEANS_SCALED_SQL = f"""
WITH {_STAGE_MEANS},
s AS (
  SELECT *, avg(mean) OVER (PARTITION BY fleet, feature) AS a,
            stddev_pop(mean) OVER (PARTITION BY fleet, feature) AS sd
  FROM means
)
SELECT fleet, life_stage, stage_order, feature,
       CASE WHEN mean IS NULL THEN NULL WHEN sd <= 1e-9 * abs(a) THEN 0e0 ELSE (mean - a) / sd END AS z
FROM s
"""

_EARLY_LATE = f"""{_STAGE_MEANS},
el AS (
  SELECT fleet, feature,
         max(CASE WHEN life_stage = 'Early-life' THEN mean END) AS early_mean,
         max(CASE WHEN life_stage = 'Late-life' THEN mean END) AS late_mean
  FROM (SELECT f.fleet, x.feature, m.life_stage, m.mean
        FROM (SELECT DISTINCT fleet FROM stages WHERE life_stage IS NOT NULL) f
        CROSS JOIN (SELECT DISTINCT feature FROM long) x
        LEFT JOIN means m ON m.fleet = f.fleet AND m.feature = x.feature) t
  GROUP BY fleet, feature
)"""

EARLY_LATE_MEANS_SQL = f"WITH {_EARLY_LATE} SELECT * FROM el"

RELATIVE_CHANGE_SQL = f"""
WITH {_EARLY_LATE}, {POSITIONS_SQL},
rc AS (
  SELECT fleet, feature,
         CASE WHEN early_mean IS NULL OR late_mean IS NULL OR early_mean = 0 THEN NULL
              WHEN abs(late_mean - early_mean) <= 1e-9 * abs(early_mean) THEN 0e0
              ELSE (late_mean - early_mean) / abs(early_mean) END AS relative_change
  FROM el
)
SELECT rc.fleet, rc.feature, rc.relative_change,
       CAST(row_number() OVER (PARTITION BY rc.fleet
            ORDER BY abs(round(rc.relative_change, 6)) DESC NULLS LAST, p.position) AS BIGINT) AS rank
FROM rc JOIN positions p USING (feature)
"""

STAGE_HISTOGRAMS_SQL = f"""
WITH {_STAGES}, st AS (SELECT * FROM stages WHERE life_stage IS NOT NULL),
{histogram_sql("st", "fleet, life_stage", "sensor_11", 30)}
"""

_DIFFS = f"""{CURRENT_ROWS_SQL},
diffs AS (
  SELECT fleet, unit_id, cycle,
         {", ".join(f"{c} - lag({c}) OVER (PARTITION BY unit_id ORDER BY cycle) AS {c}_diff" for c in SENSORS)}
  FROM train_rows
)"""

CYCLE_DIFFS_SQL = f"WITH {_DIFFS} SELECT * FROM diffs"

SENSOR_NOISE_SQL = f"""
WITH {_DIFFS}, {POSITIONS_SQL},
long AS ({unpivot_sql("diffs", "fleet", [f"{c}_diff" for c in SENSORS])}),
agg AS (
  SELECT fleet, replace(feature, '_diff', '') AS feature, CAST(count(value) AS BIGINT) AS n_diffs,
         stddev_samp(value) AS noise_std
  FROM long GROUP BY fleet, feature
)
SELECT a.fleet, a.feature, a.n_diffs, a.noise_std,
       CAST(row_number() OVER (PARTITION BY a.fleet ORDER BY round(a.noise_std, 6) ASC NULLS LAST, p.position) AS BIGINT) AS rank
FROM agg a JOIN positions p USING (feature)
"""

ROLLING_MEAN_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT fleet, unit_id, cycle, sensor_15 AS value,
       CASE WHEN count(sensor_15) OVER w = 10 THEN avg(sensor_15) OVER w END AS rolling_mean
FROM train_rows
WINDOW w AS (PARTITION BY unit_id ORDER BY cycle ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING)
"""

_SETTINGS_LONG = f"""{CURRENT_ROWS_SQL},
settings_long AS ({unpivot_sql("train_rows", "fleet", SETTINGS)})"""

SETTING_HISTOGRAMS_SQL = f"WITH {_SETTINGS_LONG}, {histogram_sql('settings_long', 'fleet, feature', 'value', 30)}"
SETTING_DENSITY_SQL = f"WITH {_SETTINGS_LONG}, {kde_sql('settings_long', 'fleet, feature', 'value', 30)}"

UNIT_SENSOR_STATS_SQL = f"""
WITH {CURRENT_ROWS_SQL}, long AS ({_SENSOR_LONG}), {_ENGINES}
SELECT e.fleet, l.unit_id, feature, avg(value) AS mean, stddev_samp(value) AS std
FROM long l JOIN engines e ON l.unit_id = e.unit_id GROUP BY e.fleet, l.unit_id, feature
"""

INITIAL_CONDITION_SQL = f"""
WITH {CURRENT_ROWS_SQL}, long AS ({_SENSOR_LONG}), {_ENGINES}
SELECT e.fleet, l.unit_id, feature, avg(value) AS mean
FROM long l JOIN engines e ON l.unit_id = e.unit_id WHERE cycle <= 10 GROUP BY e.fleet, l.unit_id, feature
"""
