"""Check SQL (DuckDB dialect) for the enrichment jobs in ``enrichment_jobs``."""

from __future__ import annotations

from dormancy.plans.feature_sql import BUSIEST_APP, FEATURE_OUTPUT, labeled_features_sql, single_segment

PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(col: str) -> str:
    """SQL expression: trimmed text as DOUBLE when it is a plain number, else NULL."""
    trimmed = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({trimmed}, '{PLAIN_NUMBER}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


_FEATURES = labeled_features_sql(single_segment(), with_label=False)
_LABELED = labeled_features_sql(single_segment())

APP_COLUMNS = "apps_installed, game_share, finance_share, social_share, snapshot_time"
DEVICE_COLUMNS = "standard_model, price_range, hardware_type, network_type, RAM"
MERGED_FEATURES = (
    "tdid, tMean, tMax, tVar, fMean, fMax, fVar, fSum, fPeriodActive, fDayActive, "
    "tNearUseDiff, standardModel, tAliveTime"
)


def complete(cols: list[str], doubles: list[str]) -> str:
    """Predicate: no column null and no double column NaN.

    NaN is tested through its text form: DuckDB's ``isnan`` misses NaN
    values read from some Parquet files.
    """
    parts = [f"{c} IS NOT NULL" for c in cols] + [
        f"lower(CAST({c} AS VARCHAR)) NOT IN ('nan', '-nan')" for c in doubles
    ]
    return " AND ".join(parts)


_FEATURE_DOUBLES = [
    "tMean", "tMax", "tMin", "tVar", "fMean", "fMax", "fMin", "fVar", "fSum",
    "fDayActive", "tNearUseDiff", "tAliveTime",
]
_MERGED_DOUBLES = [c for c in _FEATURE_DOUBLES if c not in ("tMin", "fMin")]

FEATURES_WITH_APP_DATA_SQL = _FEATURES + f"""
SELECT {FEATURE_OUTPUT}, {APP_COLUMNS}
FROM f JOIN app_features USING (tdid)
"""

FEATURES_WITH_DEVICE_INFO_SQL = _FEATURES + f"""
SELECT * FROM (
  SELECT {FEATURE_OUTPUT}, {DEVICE_COLUMNS}
  FROM f JOIN device_models d ON f.standardModel = d.standard_model
) x
WHERE {complete(FEATURE_OUTPUT.split(', ') + DEVICE_COLUMNS.split(', '),
                _FEATURE_DOUBLES + ['price_range', 'hardware_type', 'network_type'])}
"""

FEATURES_WITH_DEVICE_INFO_LENIENT_SQL = _FEATURES + """
SELECT DISTINCT tdid, tMean, tMax, tMin, tVar, fMean, fMax, fMin, fVar, fSum, fPeriodActive,
       fDayActive, tNearUseDiff, tAliveTime, price_range, hardware_type, network_type, RAM
FROM f LEFT JOIN device_models d ON f.standardModel = d.standard_model
"""

_USAGE = f"""
CASE WHEN u.initUsefreq IS NULL THEN 2.0 ELSE {parse_decimal('u.initUsefreq')} END AS initUsefreq
"""

FEATURES_WITH_INITIAL_USAGE_SQL = _FEATURES + f"""
SELECT {', '.join('f.' + c for c in FEATURE_OUTPUT.split(', '))}, {_USAGE}
FROM f LEFT JOIN (SELECT DISTINCT tdid, initUsefreq FROM initial_usage) u USING (tdid)
"""

_MERGED = f"""
, merged AS (
  SELECT * FROM (
    SELECT {MERGED_FEATURES}, {APP_COLUMNS}, {DEVICE_COLUMNS}
    FROM f JOIN app_features USING (tdid)
           JOIN device_models d ON f.standardModel = d.standard_model
  ) x
  WHERE {complete(MERGED_FEATURES.split(', ') + APP_COLUMNS.split(', ') + DEVICE_COLUMNS.split(', '),
                  _MERGED_DOUBLES + ['game_share', 'finance_share', 'social_share',
                                     'price_range', 'hardware_type', 'network_type'])}
)
"""

MERGE_FEATURES_SQL = _FEATURES + _MERGED + "SELECT * FROM merged"

ENRICHED_TRAINING_SET_SQL = _LABELED + _MERGED + f"""
SELECT m.*, {_USAGE.strip()},
       CASE WHEN m.tdid IN (SELECT tdid FROM la) THEN 0.0 ELSE 1.0 END AS label
FROM merged m LEFT JOIN (SELECT DISTINCT tdid, initUsefreq FROM initial_usage) u USING (tdid)
"""

OS_VERSION_CODE_SQL = """
SELECT DISTINCT osStandardVersion,
       coalesce(CAST(nullif(regexp_extract(osStandardVersion, '[0-9]'), '') AS DOUBLE), 5.0) AS os_code
FROM activity_days
"""

DEVICE_RAM_NUMERIC_SQL = f"""
SELECT standard_model, RAM, {parse_decimal('RAM')} AS ram_gb FROM device_models
"""

BUILD_INITIAL_USAGE_SQL = f"""
WITH a AS (SELECT * FROM activity_days WHERE appKey = {BUSIEST_APP} AND tdid IS NOT NULL),
u AS (SELECT tdid, min(installTime) AS installed FROM a WHERE installTime <> DATE '1970-01-01' GROUP BY tdid)
SELECT tdid, CAST(CAST(coalesce(sum(freq) FILTER (WHERE receiveTime BETWEEN installed AND installed + 6), 0)
                  AS BIGINT) AS VARCHAR) AS initUsefreq
FROM a JOIN u USING (tdid)
WHERE installed BETWEEN DATE '2026-04-01' AND DATE '2026-08-23'
GROUP BY tdid
"""
