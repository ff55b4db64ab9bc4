"""Correlation, lifetime, RUL and outlier reports over current train readings.

Each report is a function of ``(spark, root)``: it reads the tables stored
under ``root`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlife.layout import FEATURES, FLEET, LAYOUT, SENSORS, SETTINGS
from runlife.operators import correlation, distributions, lifecycle, outliers, traces, units
from runlife.plans.base import load_current_train
from runlife.plans.sql import (
    CURRENT_ROWS_SQL,
    POSITIONS_SQL,
    TRAIN_RUL_SQL,
    histogram_sql,
    kde_sql,
    pearson_sql,
    unpivot_sql,
)


def train_rul_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every current train reading with its remaining useful life."""
    return lifecycle.train_rul(load_current_train(spark, root))


def corr_with_rul(spark: SparkSession, root: str) -> DataFrame:
    """Which sensors track remaining life: r of each sensor with RUL, ranked ascending."""
    return correlation.corr_with_rul(train_rul_rows(spark, root), SENSORS)


CORR_WITH_RUL_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {TRAIN_RUL_SQL}, {POSITIONS_SQL},
long AS ({unpivot_sql("train_rul", "fleet, rul", SENSORS)}),
r AS (
  SELECT fleet, feature, {pearson_sql("value", "CAST(rul AS DOUBLE)")} AS r
  FROM long GROUP BY fleet, feature
)
SELECT r.fleet, r.feature, r.r,
       CAST(row_number() OVER (PARTITION BY r.fleet
            ORDER BY round(r.r, 6) ASC NULLS LAST, p.position) AS BIGINT) AS rank
FROM r JOIN positions p USING (feature)
"""


def corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Full Pearson matrix of the 26 layout columns per fleet."""
    return correlation.corr_matrix(load_current_train(spark, root), LAYOUT)


def corr_with_cycle(spark: SparkSession, root: str) -> DataFrame:
    """r of every layout column with cycle per fleet, ranked ascending."""
    return correlation.corr_with_cycle(load_current_train(spark, root), LAYOUT)


def sensor_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sensor-by-sensor Pearson matrix per fleet."""
    return correlation.sensor_corr_matrix(load_current_train(spark, root))


def corr_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sensor pairs by correlation, strongest positive first."""
    return correlation.corr_pairs(load_current_train(spark, root))


def high_positive_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Sensor pairs with r above 0.9."""
    return correlation.high_positive_pairs(corr_pairs(spark, root))


def high_abs_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Sensor pairs with |r| above 0.9, keeping the sign."""
    return correlation.high_abs_pairs(corr_pairs(spark, root))


def setting_sensor_corr(spark: SparkSession, root: str) -> DataFrame:
    """r of each operating setting with each sensor per fleet."""
    return correlation.setting_sensor_corr(load_current_train(spark, root))


def unit_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime (largest current cycle) of each train engine."""
    return lifecycle.unit_lifetimes(load_current_train(spark, root))


def lifetime_histogram(spark: SparkSession, root: str, bins: int = 15) -> DataFrame:
    """Equal-width histogram of train lifetimes per fleet, one count per engine."""
    return distributions.histogram(unit_lifetimes(spark, root), [FLEET], "lifetime", bins)


def lifetime_density(spark: SparkSession, root: str, bins: int = 15) -> DataFrame:
    """Gaussian density of train lifetimes per fleet, scaled to the histogram."""
    return distributions.kde_curve(unit_lifetimes(spark, root), [FLEET], "lifetime", bins)


def approx_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact count, mean and extremes of lifetimes with sketched quartiles."""
    return lifecycle.approx_lifetime_summary(unit_lifetimes(spark, root))


def unit_sensor_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every sensor for each train engine."""
    return units.unit_sensor_means(load_current_train(spark, root))


def train_rul(spark: SparkSession, root: str) -> DataFrame:
    """Every train reading labelled with cycles left until its engine's failure."""
    return train_rul_rows(spark, root)


def rul_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of RUL over all train readings per fleet."""
    return distributions.histogram(train_rul_rows(spark, root), [FLEET], "rul", bins)


def rul_density(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Gaussian density of RUL over train readings per fleet."""
    return distributions.kde_curve(train_rul_rows(spark, root), [FLEET], "rul", bins)


def sensor_vs_rul(spark: SparkSession, root: str, feature: str = "sensor_9") -> DataFrame:
    """One sensor's reading against RUL over all train rows."""
    return traces.sensor_vs_rul(train_rul_rows(spark, root), feature)


def sensor_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact first and third quartiles of every sensor per fleet."""
    return outliers.sensor_quartiles(load_current_train(spark, root))


def approx_sensor_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched first and third quartiles of every sensor per fleet."""
    return outliers.approx_sensor_quartiles(load_current_train(spark, root))


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile-range fences of every sensor per fleet."""
    return outliers.iqr_fences(sensor_quartiles(spark, root))


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null train reading flagged against its sensor's fleet fences."""
    rows = load_current_train(spark, root)
    return outliers.flag_outliers(rows, outliers.iqr_fences(outliers.sensor_quartiles(rows)))


def _outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = load_current_train(spark, root)
    return outliers.outlier_summary(rows, outliers.iqr_fences(outliers.sensor_quartiles(rows)))


def outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Outlying readings per sensor and fleet, most first."""
    return outliers.outlier_counts(_outlier_summary(spark, root))


def outlier_percentages(spark: SparkSession, root: str) -> DataFrame:
    """Share of each fleet's train rows that are outliers, per sensor."""
    return outliers.outlier_percentages(_outlier_summary(spark, root))


def top_outlier_sensor(spark: SparkSession, root: str) -> DataFrame:
    """The sensor with the most outliers in each fleet."""
    return outliers.top_outlier_sensor(outlier_counts(spark, root))


_LAYOUT_LONG = unpivot_sql("train_rows", "fleet, unit_id, cycle", LAYOUT)

# Pairwise Pearson r of every ordered pair of layout columns, self-joining the
# long form on the row key so each pair uses its pairwise-complete rows.
CORR_MATRIX_SQL = f"""
WITH {CURRENT_ROWS_SQL},
long AS ({_LAYOUT_LONG})
SELECT a.fleet, a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN a.feature = b.feature THEN
              CASE WHEN min(a.value) < max(a.value) THEN 1e0 END
            ELSE {pearson_sql("b.value", "a.value")} END AS r
FROM long a JOIN long b ON a.fleet = b.fleet AND a.unit_id = b.unit_id AND a.cycle = b.cycle
GROUP BY a.fleet, a.feature, b.feature
"""

_SENSOR_LONG = unpivot_sql("train_rows", "fleet, unit_id, cycle", SENSORS)

SENSOR_CORR_MATRIX_SQL = f"""
WITH {CURRENT_ROWS_SQL},
long AS ({_SENSOR_LONG})
SELECT a.fleet, a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN a.feature = b.feature THEN
              CASE WHEN min(a.value) < max(a.value) THEN 1e0 END
            ELSE {pearson_sql("b.value", "a.value")} END AS r
FROM long a JOIN long b ON a.fleet = b.fleet AND a.unit_id = b.unit_id AND a.cycle = b.cycle
GROUP BY a.fleet, a.feature, b.feature
"""

CORR_WITH_CYCLE_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {POSITIONS_SQL},
long AS ({unpivot_sql("train_rows", "fleet, cycle", LAYOUT)}),
r AS (
  SELECT fleet, feature,
         CASE WHEN feature = 'cycle' THEN CASE WHEN min(value) < max(value) THEN 1e0 END
              ELSE {pearson_sql("value", "CAST(cycle AS DOUBLE)")} END AS r
  FROM long GROUP BY fleet, feature
)
SELECT r.fleet, r.feature, r.r,
       CAST(row_number() OVER (PARTITION BY r.fleet
            ORDER BY round(r.r, 6) ASC NULLS LAST, p.position) AS BIGINT) AS rank
FROM r JOIN positions p USING (feature)
"""

_PAIRS_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {POSITIONS_SQL},
long AS ({_SENSOR_LONG}),
m AS (
  SELECT a.fleet, a.feature AS feature_a, b.feature AS feature_b, {pearson_sql("b.value", "a.value")} AS r
  FROM long a JOIN long b ON a.fleet = b.fleet AND a.unit_id = b.unit_id AND a.cycle = b.cycle
  GROUP BY a.fleet, a.feature, b.feature
),
pairs AS (
  SELECT m.*, pa.position AS pos_a, pb.position AS pos_b,
         CAST(row_number() OVER (PARTITION BY m.fleet
              ORDER BY round(m.r, 6) DESC, pa.position, pb.position) AS BIGINT) AS rank
  FROM m JOIN positions pa ON pa.feature = m.feature_a JOIN positions pb ON pb.feature = m.feature_b
  WHERE pa.position < pb.position AND m.r IS NOT NULL
)
"""

CORR_PAIRS_SQL = _PAIRS_SQL + "SELECT fleet, feature_a, feature_b, r, rank FROM pairs"

HIGH_POSITIVE_PAIRS_SQL = _PAIRS_SQL + """
SELECT fleet, feature_a, feature_b, r,
       CAST(row_number() OVER (PARTITION BY fleet ORDER BY rank) AS BIGINT) AS rank
FROM pairs WHERE r > 0.9e0
"""

HIGH_ABS_PAIRS_SQL = _PAIRS_SQL + """
SELECT fleet, feature_a, feature_b, r,
       CAST(row_number() OVER (PARTITION BY fleet ORDER BY rank) AS BIGINT) AS rank
FROM pairs WHERE abs(r) > 0.9e0
"""

SETTING_SENSOR_CORR_SQL = f"""
WITH {CURRENT_ROWS_SQL},
s AS ({unpivot_sql("train_rows", "fleet, unit_id, cycle", SETTINGS)}),
x AS ({_SENSOR_LONG})
SELECT s.fleet, s.feature AS setting, x.feature AS sensor, {pearson_sql("x.value", "s.value")} AS r
FROM s JOIN x ON s.fleet = x.fleet AND s.unit_id = x.unit_id AND s.cycle = x.cycle
GROUP BY s.fleet, s.feature, x.feature
"""

UNIT_LIFETIMES_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT arg_max(fleet, cycle) AS fleet, unit_id, max(cycle) AS lifetime FROM train_rows GROUP BY unit_id
"""

_LIFETIMES = f"{CURRENT_ROWS_SQL}, lifetimes AS (SELECT arg_max(fleet, cycle) AS fleet, unit_id, max(cycle) AS lifetime FROM train_rows GROUP BY unit_id)"

LIFETIME_HISTOGRAM_SQL = f"WITH {_LIFETIMES}, {histogram_sql('lifetimes', 'fleet', 'lifetime', 15)}"
LIFETIME_DENSITY_SQL = f"WITH {_LIFETIMES}, {kde_sql('lifetimes', 'fleet', 'lifetime', 15)}"

UNIT_SENSOR_MEANS_SQL = f"""
WITH {CURRENT_ROWS_SQL},
long AS ({_SENSOR_LONG}),
engines AS (SELECT unit_id, arg_max(fleet, cycle) AS fleet FROM train_rows GROUP BY unit_id)
SELECT e.fleet, l.unit_id, feature, avg(value) AS mean FROM long l JOIN engines e ON l.unit_id = e.unit_id
GROUP BY e.fleet, l.unit_id, feature
"""

TRAIN_RUL_TABLE_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {TRAIN_RUL_SQL}
SELECT fleet, unit_id, cycle, rul, {", ".join(FEATURES)} FROM train_rul
"""

RUL_HISTOGRAM_SQL = f"WITH {CURRENT_ROWS_SQL}, {TRAIN_RUL_SQL}, {histogram_sql('train_rul', 'fleet', 'rul', 30)}"
RUL_DENSITY_SQL = f"WITH {CURRENT_ROWS_SQL}, {TRAIN_RUL_SQL}, {kde_sql('train_rul', 'fleet', 'rul', 30)}"

SENSOR_VS_RUL_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {TRAIN_RUL_SQL}
SELECT fleet, unit_id, cycle, sensor_9 AS value, rul FROM train_rul
"""

_FENCES = f"""{CURRENT_ROWS_SQL}, {POSITIONS_SQL},
long AS ({_SENSOR_LONG}),
quartiles AS (
  SELECT fleet, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long WHERE value IS NOT NULL GROUP BY fleet, feature
),
fences AS (
  SELECT fleet, feature, q1, q3, q3 - q1 AS iqr, q1 - 1.5e0 * (q3 - q1) AS lower,
         q3 + 1.5e0 * (q3 - q1) AS upper
  FROM quartiles
),
flagged AS (
  SELECT l.fleet, l.unit_id, l.cycle, l.feature, l.value,
         coalesce(l.value < f.lower OR l.value > f.upper, false) AS is_outlier
  FROM long l LEFT JOIN fences f USING (fleet, feature)
),
summary AS (
  SELECT fleet, feature, CAST(count_if(is_outlier) AS BIGINT) AS n_outliers, count(*) AS n_rows
  FROM flagged GROUP BY fleet, feature
),
counts AS (
  SELECT s.fleet, s.feature, s.n_outliers,
         CAST(row_number() OVER (PARTITION BY s.fleet ORDER BY s.n_outliers DESC, p.position) AS BIGINT) AS rank
  FROM summary s JOIN positions p USING (feature)
)"""

SENSOR_QUARTILES_SQL = f"WITH {_FENCES} SELECT fleet, feature, q1, q3 FROM quartiles"
IQR_FENCES_SQL = f"WITH {_FENCES} SELECT * FROM fences"
FLAG_OUTLIERS_SQL = f"WITH {_FENCES} SELECT * FROM flagged WHERE value IS NOT NULL"
OUTLIER_COUNTS_SQL = f"WITH {_FENCES} SELECT * FROM counts"
OUTLIER_PERCENTAGES_SQL = f"""WITH {_FENCES}
SELECT s.fleet, s.feature, s.n_outliers / s.n_rows * 100e0 AS pct,
       CAST(row_number() OVER (PARTITION BY s.fleet ORDER BY s.n_outliers / s.n_rows * 100e0 DESC, p.position) AS BIGINT) AS rank
FROM summary s JOIN positions p USING (feature)
"""
TOP_OUTLIER_SENSOR_SQL = f"WITH {_FENCES} SELECT fleet, feature, n_outliers FROM counts WHERE rank = 1"
