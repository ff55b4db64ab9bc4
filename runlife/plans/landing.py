"""Reports over landed text files: typed telemetry, labels, quarantine, delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlife.layout import FEATURES
from runlife.plans.sql import POSITIONS_SQL
from runlife.sources import landed
from runlife.sources.tables import read_landed_lines


def ingest_telemetry_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed telemetry rows parsed from each file's latest landing."""
    return landed.ingest_telemetry(read_landed_lines(spark, root))


def ingest_rul_label_files(spark: SparkSession, root: str) -> DataFrame:
    """RUL labels parsed from each label file's latest landing."""
    return landed.ingest_labels(read_landed_lines(spark, root))


def telemetry_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected telemetry and label lines with a reason."""
    return landed.telemetry_quarantine(read_landed_lines(spark, root))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Column types inferred from the text of accepted telemetry lines."""
    return landed.infer_column_types(read_landed_lines(spark, root))


def landed_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file and landing: lines read, blank, accepted and quarantined."""
    return landed.landed_file_report(read_landed_lines(spark, root))


# Reference statements. They restate the parsing rules with the same patterns.
_N = landed.NUMBER
_W = landed.WHOLE

_CLASSIFIED = rf"""
info AS (
  SELECT file_name, line_no, line, landed_at,
         regexp_extract(file_name, '{landed.FILE_PATTERN}', 2) AS kind,
         regexp_extract(file_name, '{landed.FILE_PATTERN}', 3) AS fleet,
         regexp_extract_all(line, '[^ \t\r]+') AS toks
  FROM src
),
classified AS (
  SELECT *, len(toks) AS n_tok,
    CASE
      WHEN len(toks) = 0 THEN NULL
      WHEN kind IN ('train', 'test') THEN
        CASE WHEN len(toks) <> 26 THEN 'wrong token count: ' || len(toks) || ' (expected 26)'
             WHEN len(list_filter(toks, lambda t: NOT regexp_full_match(t, '{_N}'))) > 0 THEN 'non-numeric token'
             WHEN NOT (regexp_full_match(toks[1], '{_W}') AND regexp_full_match(toks[2], '{_W}'))
               THEN 'engine number or cycle is not a whole number'
             WHEN TRY_CAST(toks[1] AS BIGINT) IS NULL OR TRY_CAST(toks[2] AS BIGINT) IS NULL
               THEN 'engine number or cycle is out of range'
        END
      WHEN kind = 'rul' THEN
        CASE WHEN len(toks) <> 1 THEN 'wrong token count: ' || len(toks) || ' (expected 1)'
             WHEN NOT regexp_full_match(toks[1], '{_W}') THEN 'non-numeric token'
             WHEN TRY_CAST(toks[1] AS BIGINT) IS NULL THEN 'label is out of range' END
      ELSE 'file name is not a telemetry or label file'
    END AS reason
  FROM info
)"""

_LATEST = """src AS (
  SELECT * FROM landed_lines l
  WHERE landed_at = (SELECT max(landed_at) FROM landed_lines m WHERE m.file_name = l.file_name)
)"""


def _num(i: int) -> str:
    v = f"TRY_CAST(toks[{i}] AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


INGEST_TELEMETRY_FILES_SQL = f"""
WITH {_LATEST}, {_CLASSIFIED}
SELECT file_name, line_no, fleet, kind AS split,
       TRY_CAST(toks[1] AS BIGINT) AS unit_no, TRY_CAST(toks[2] AS BIGINT) AS cycle,
       {", ".join(f"{_num(i + 3)} AS {c}" for i, c in enumerate(FEATURES))}
FROM classified WHERE kind IN ('train', 'test') AND n_tok > 0 AND reason IS NULL
"""

INGEST_RUL_LABEL_FILES_SQL = f"""
WITH {_LATEST}, {_CLASSIFIED}
SELECT regexp_replace(file_name, '(^|/)rul_([^/]*)$', '\\1test_\\2') AS test_file,
       line_no AS unit_no, fleet, TRY_CAST(toks[1] AS BIGINT) AS rul
FROM classified WHERE kind = 'rul' AND n_tok > 0 AND reason IS NULL
"""

TELEMETRY_QUARANTINE_SQL = f"""
WITH {_LATEST}, {_CLASSIFIED}
SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""

INFER_COLUMN_TYPES_SQL = f"""
WITH {_LATEST}, {_CLASSIFIED}, {POSITIONS_SQL},
ok AS (SELECT kind AS split, toks FROM classified WHERE kind IN ('train', 'test') AND n_tok > 0 AND reason IS NULL),
tokens AS (SELECT split, unnest(range(1, 27)) AS position, unnest(toks) AS t FROM ok),
agg AS (
  SELECT split, position, bool_and(regexp_full_match(t, '{_W}')) AS is_int,
         bool_and(regexp_full_match(t, '{_N}')) AS is_num, count_if(t <> 'NaN') AS n_tokens
  FROM tokens GROUP BY split, position
)
SELECT a.split, CAST(a.position AS INTEGER) AS position, p.feature,
       CASE WHEN is_int THEN 'bigint' WHEN is_num THEN 'double' ELSE 'string' END AS dtype,
       CAST(a.n_tokens AS BIGINT) AS n_tokens
FROM agg a JOIN positions p ON p.position = a.position
"""

LANDED_FILE_REPORT_SQL = f"""
WITH src AS (SELECT * FROM landed_lines), {_CLASSIFIED},
per AS (
  SELECT file_name, landed_at, max(kind) AS kind, max(fleet) AS fleet, count(*) AS n_lines,
         count_if(n_tok = 0) AS n_blank, count_if(n_tok > 0 AND reason IS NULL) AS n_accepted
  FROM classified GROUP BY file_name, landed_at
)
SELECT file_name, landed_at, kind, fleet, CAST(n_lines AS BIGINT) AS n_lines,
       CAST(n_blank AS BIGINT) AS n_blank, CAST(n_accepted AS BIGINT) AS n_accepted,
       CAST(n_lines - n_blank - n_accepted AS BIGINT) AS n_quarantined,
       landed_at = max(landed_at) OVER (PARTITION BY file_name) AS is_latest
FROM per
"""

TEXT_FOLDER_RUL_SQL = f"""
WITH telemetry AS ({INGEST_TELEMETRY_FILES_SQL}), labels AS ({INGEST_RUL_LABEL_FILES_SQL})
SELECT t.*, CAST(max(t.cycle) OVER (PARTITION BY t.file_name, t.unit_no) - t.cycle
                 + CASE WHEN t.split = 'train' THEN 0 ELSE l.rul END AS BIGINT) AS rul
FROM telemetry t LEFT JOIN labels l ON l.test_file = t.file_name AND l.unit_no = t.unit_no
"""
