"""SQL building blocks for the reference statements the reports are tested against.

The statements run on any engine with standard window functions and views
named after the stored tables (``engine_cycles``, ``rul_labels``, ...). They
state what a report returns in the plainest form, without regard to scale.
"""

from __future__ import annotations

from runlife.layout import FEATURES, POSITION, SENSORS


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


FEATURE_LIST = ", ".join(FEATURES)
SENSOR_LIST = ", ".join(SENSORS)

# Layout positions as a relation: feature name and its place from 1 to 26.
POSITIONS_SQL = "positions(feature, position) AS (VALUES " + ", ".join(
    f"('{name}', {pos})" for name, pos in POSITION.items()
) + ")"

# Current readings: per (unit_id, cycle) the rows at the latest ingested_at,
# exact repeats once, keys whose latest rows still differ dropped, NaN as NULL.
CURRENT_ROWS_SQL = f"""
clean AS (
  SELECT unit_id, cycle, fleet, split, {", ".join(_nan_null(c) for c in FEATURES)},
         recorded_at, ingested_at
  FROM engine_cycles
),
at_latest AS (
  SELECT DISTINCT * FROM (
    SELECT *, max(ingested_at) OVER (PARTITION BY unit_id, cycle) AS latest_at FROM clean
  ) t WHERE ingested_at = latest_at
),
current_rows AS (
  SELECT unit_id, cycle, fleet, split, {FEATURE_LIST}, recorded_at, ingested_at
  FROM (SELECT *, count(*) OVER (PARTITION BY unit_id, cycle) AS n_versions FROM at_latest) t
  WHERE n_versions = 1
),
train_rows AS (SELECT * FROM current_rows WHERE split = 'train')
"""

TRAIN_RUL_SQL = """
train_rul AS (
  SELECT *, max(cycle) OVER (PARTITION BY unit_id) - cycle AS rul FROM train_rows
)
"""


def unpivot_sql(source: str, ids: str, features: list[str]) -> str:
    """Long form of ``source`` keeping NULL values, one row per row and feature."""
    parts = [
        f"SELECT {ids}, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM {source}"
        for f in features
    ]
    return "\nUNION ALL\n".join(parts)


def varies_sql(v: str, other: str) -> str:
    """The values of ``v`` on rows where ``other`` is present hold two distinct values."""
    inner = f"CASE WHEN {other} IS NOT NULL THEN {v} END"
    return f"(min({inner}) < max({inner}))"


def pearson_sql(y: str, x: str) -> str:
    """Pearson r from regr_ co-moments; NULL without spread on either side."""
    sxx, syy, sxy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_sxy({y}, {x})"
    return (
        f"CASE WHEN {varies_sql(x, y)} AND {varies_sql(y, x)} AND {sxx} > 0 AND {syy} > 0 THEN "
        f"greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END"
    )


def rank_sql(partition: str, order: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition} ORDER BY {order}) AS BIGINT)"


LIFE_STAGES_SQL = """
staged AS (
  SELECT t.*, lifetime,
         CASE WHEN lifetime = 0 THEN NULL ELSE CAST(cycle AS DOUBLE) / lifetime END AS life_progress
  FROM train_rows t
  JOIN (SELECT unit_id, max(cycle) AS lifetime FROM train_rows GROUP BY unit_id) l USING (unit_id)
),
stages AS (
  SELECT *,
    CASE WHEN life_progress >= 0 AND life_progress <= 0.2e0 THEN 'Early-life'
         WHEN life_progress > 0.2e0 AND life_progress <= 0.8e0 THEN 'Mid-life'
         WHEN life_progress > 0.8e0 AND life_progress <= 1e0 THEN 'Late-life' END AS life_stage,
    CASE WHEN life_progress >= 0 AND life_progress <= 0.2e0 THEN 1
         WHEN life_progress > 0.2e0 AND life_progress <= 0.8e0 THEN 2
         WHEN life_progress > 0.8e0 AND life_progress <= 1e0 THEN 3 END AS stage_order
  FROM staged
)
"""


def histogram_sql(source: str, group: str, value: str, bins: int) -> str:
    """Equal-width histogram of ``value`` per ``group`` (comma list), empty bins kept."""
    g_on = " AND ".join(f"v.{g.strip()} = e.{g.strip()}" for g in group.split(","))
    g_e = ", ".join(f"e.{g.strip()}" for g in group.split(","))
    return f"""
vals AS (SELECT {group}, CAST({value} AS DOUBLE) AS x FROM {source} WHERE {value} IS NOT NULL),
stats AS (SELECT {group}, min(x) AS lo0, max(x) AS hi0 FROM vals GROUP BY {group}),
edges AS (
  SELECT {group},
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5e0 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5e0 ELSE hi0 END AS hi
  FROM stats
),
edges2 AS (SELECT *, (hi - lo) / {bins} AS w FROM edges),
guess AS (
  SELECT {g_e}, v.x, e.lo, e.hi, e.w,
         least(CAST(floor((v.x - e.lo) / (e.hi - e.lo) * {bins}) AS BIGINT), {bins - 1}) AS g
  FROM vals v JOIN edges2 e ON {g_on}
),
down AS (
  SELECT *, CASE WHEN x < (CASE WHEN g >= {bins} THEN hi ELSE lo + g * w END) THEN g - 1 ELSE g END AS d
  FROM guess
),
up AS (
  SELECT *, CASE WHEN x >= (CASE WHEN d + 1 >= {bins} THEN hi ELSE lo + (d + 1) * w END)
                  AND d < {bins - 1} THEN d + 1 ELSE d END AS bin
  FROM down
),
counts AS (SELECT {group}, bin, count(*) AS n FROM up GROUP BY {group}, bin),
grid AS (SELECT {g_e}, e.lo, e.hi, e.w, CAST(b.bin AS BIGINT) AS bin
         FROM edges2 e CROSS JOIN range(0, {bins}) b(bin))
SELECT {", ".join(f"grid.{g.strip()}" for g in group.split(","))}, grid.bin,
       CASE WHEN grid.bin >= {bins} THEN grid.hi ELSE grid.lo + grid.bin * grid.w END AS bin_lo,
       CASE WHEN grid.bin + 1 >= {bins} THEN grid.hi ELSE grid.lo + (grid.bin + 1) * grid.w END AS bin_hi,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN counts USING ({group}, bin)
"""


def kde_sql(source: str, group: str, value: str, bins: int, points: int = 200) -> str:
    """Gaussian density of ``value`` per ``group`` on an even grid, Scott bandwidth."""
    g_on = " AND ".join(f"v.{g.strip()} = s.{g.strip()}" for g in group.split(","))
    g_s = ", ".join(f"s.{g.strip()}" for g in group.split(","))
    return f"""
vals AS (SELECT {group}, CAST({value} AS DOUBLE) AS x FROM {source} WHERE {value} IS NOT NULL),
stats AS (
  SELECT {group}, count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd
  FROM vals GROUP BY {group}
),
curve AS (
  SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2e0) AS h, (hi - lo) / {points - 1} AS step,
         (hi - lo) / {bins} AS w
  FROM stats WHERE lo < hi AND sd > 0
),
grid AS (
  SELECT {g_s}, s.n, s.h, s.w, CAST(p.point AS BIGINT) AS point,
         CASE WHEN p.point = {points - 1} THEN s.hi ELSE s.lo + p.point * s.step END AS gx
  FROM curve s CROSS JOIN range(0, {points}) p(point)
),
summed AS (
  SELECT {g_s}, s.point, s.gx, s.n, s.h, s.w,
         sum(exp(-0.5e0 * ((s.gx - v.x) / s.h) * ((s.gx - v.x) / s.h))) AS k
  FROM grid s JOIN vals v ON {g_on}
  GROUP BY {g_s}, s.point, s.gx, s.n, s.h, s.w
)
SELECT {group}, point, gx AS x, k / (n * h * sqrt(2 * pi())) AS density,
       k / (n * h * sqrt(2 * pi())) * n * w AS scaled
FROM summed
"""
