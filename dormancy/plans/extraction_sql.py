"""Check SQL (DuckDB dialect) for the extraction jobs in ``extraction_jobs``."""

from __future__ import annotations

from dormancy.plans.feature_sql import FEATURE_OUTPUT, labeled_features_sql

TRACKED_APPS = "(SELECT DISTINCT appKey FROM activity_days WHERE appKey IS NOT NULL)"


def utc_date(ms: str) -> str:
    """UTC calendar date of epoch milliseconds, exact for any sign."""
    return f"CAST(DATE '1970-01-01' + CAST(floor(({ms}) / 86400000.0) AS INTEGER) AS DATE)"


def daily_rows_sql(
    source: str = "app_events", where: str = "TRUE", null_install: str = "DATE '1970-01-01'", counted: str = "*"
) -> str:
    """Daily activity rows from raw events of ``source`` passing ``where``."""
    return f"""
SELECT tdid, appKey, receiveTime, CAST(coalesce(platform, 0) AS INTEGER) AS platform,
       coalesce({utc_date('installMs')}, {null_install}) AS installTime,
       brand, standardModel, osStandardVersion, CAST(count({counted}) AS BIGINT) AS freq, day
FROM (
  SELECT log_day AS day, eventId, tdid, app.appKey AS appKey, {utc_date('receiveTime')} AS receiveTime,
         platform, app.installTime AS installMs, device.brand AS brand,
         device.standardModel AS standardModel, os.osStandardVersion AS osStandardVersion
  FROM {source}
  WHERE app.appKey IN {TRACKED_APPS} AND tdid IS NOT NULL AND ({where})
) e
GROUP BY day, tdid, appKey, receiveTime, platform, installMs, brand, standardModel, osStandardVersion
"""


FLATTEN_EVENTS_SQL = """
SELECT tdid, app.appKey AS appKey, receiveTime, platform, app.installTime AS installTime,
       device.brand AS brand, device.standardModel AS standardModel,
       os.osStandardVersion AS osStandardVersion
FROM app_events
"""

ALLOWED_APP_EVENTS_SQL = FLATTEN_EVENTS_SQL + f"WHERE app.appKey IN {TRACKED_APPS}\n"

EXTRACT_DAILY_ACTIVITY_SQL = daily_rows_sql()
DISTINCT_DAILY_ACTIVITY_SQL = daily_rows_sql(counted="DISTINCT eventId")

EXTRACT_KEEP_NULL_INSTALL_SQL = daily_rows_sql(null_install="CAST(NULL AS DATE)")

BACKFILL_DAILY_ACTIVITY_SQL = daily_rows_sql(
    where="log_day BETWEEN DATE '2026-09-10' AND DATE '2026-09-20'"
)

EXTRACTION_REJECTS_SQL = f"""
WITH r AS (
  SELECT CASE WHEN app.appKey IS NULL OR app.appKey NOT IN {TRACKED_APPS} THEN 'untracked_app'
              WHEN tdid IS NULL THEN 'null_tdid' ELSE 'kept' END AS reason
  FROM app_events
)
SELECT k.reason, CAST(count(r.reason) AS BIGINT) AS events
FROM (VALUES ('untracked_app'), ('null_tdid'), ('kept')) k(reason) LEFT JOIN r USING (reason)
GROUP BY k.reason
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT log_day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE {utc_date('receiveTime')} < log_day) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE {utc_date('receiveTime')} > log_day) AS BIGINT) AS ahead_events,
       CAST(coalesce(max(log_day - {utc_date('receiveTime')})
            FILTER (WHERE {utc_date('receiveTime')} < log_day), 0) AS INTEGER) AS max_delay_days
FROM app_events GROUP BY log_day
"""

# Asia/Shanghai is UTC+8 without daylight saving over the years of the data.
EVENT_DATES_IN_ZONE_SQL = f"""
SELECT eventId, {utc_date('receiveTime + 28800000')} AS receive_date,
       {utc_date('app.installTime + 28800000')} AS install_date
FROM app_events
"""

RAW_BUSIEST_APP = f"""(SELECT app.appKey FROM app_events WHERE app.appKey IN {TRACKED_APPS}
  GROUP BY app.appKey ORDER BY count(*) DESC, app.appKey LIMIT 1)"""

FEATURES_FROM_RAW_SQL = (
    "WITH raw_daily AS ("
    + daily_rows_sql(where="log_day BETWEEN DATE '2026-10-02' AND DATE '2026-10-15'")
    + "),\n"
    + labeled_features_sql(
        f"SELECT {RAW_BUSIEST_APP} AS seg_app, DATE '2026-10-16' AS w, 14 AS p",
        source="raw_daily",
        with_label=False,
    ).replace("WITH seg AS", "seg AS", 1)
    + f"SELECT {FEATURE_OUTPUT} FROM f"
)
