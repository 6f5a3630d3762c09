"""Jobs on single users' sessions and devices, with the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dormancy.operators import usage
from dormancy.plans.extraction_jobs import RawInputs
from dormancy.plans.study import DEFAULT_STUDY, SWITCHING_WATCH_DAY, Study, StudyInputs
from dormancy.sources.tables import TableFolder

APP_SESSIONS_SQL = """
WITH events AS (
  SELECT DISTINCT eventId, tdid, app.appKey AS appKey, receiveTime FROM app_events
  WHERE tdid IS NOT NULL AND app.appKey IN (SELECT appKey FROM activity_days)
),
marked AS (
  SELECT *, CASE WHEN receiveTime - lag(receiveTime) OVER w < 1800000 THEN 0 ELSE 1 END AS starts
  FROM events WINDOW w AS (PARTITION BY tdid, appKey ORDER BY receiveTime, eventId)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY tdid, appKey ORDER BY receiveTime, eventId) AS session FROM marked
)
SELECT tdid, appKey, min(receiveTime) AS session_start, max(receiveTime) AS session_end, count(*) AS events
FROM numbered GROUP BY tdid, appKey, session
"""

LAST_KNOWN_DEVICE_SQL = """
WITH models AS (
  SELECT tdid, receiveTime AS model_day, min(standardModel) AS model FROM activity_days
  WHERE standardModel IS NOT NULL GROUP BY tdid, receiveTime
)
SELECT a.tdid, a.appKey, a.receiveTime, a.standardModel, a.freq, a.day,
  coalesce(a.standardModel, m.model) AS known_model,
  CASE WHEN a.standardModel IS NULL THEN m.model_day ELSE a.receiveTime END AS model_day
FROM activity_days a ASOF LEFT JOIN models m ON a.tdid = m.tdid AND a.receiveTime >= m.model_day
"""

APP_SWITCHING_SQL = """
WITH used AS (
  SELECT tdid, upper(app.appKey) AS app,
    count(*) FILTER (WHERE log_day < DATE '2026-10-15') > 0 AS before,
    count(*) FILTER (WHERE log_day >= DATE '2026-10-15') > 0 AS after
  FROM app_events
  WHERE log_day BETWEEN DATE '2026-10-01' AND DATE '2026-10-21' AND tdid IS NOT NULL AND app.appKey IS NOT NULL
  GROUP BY ALL
),
lost AS (SELECT *, count(*) OVER (PARTITION BY app) AS lost_users FROM used WHERE before AND NOT after)
SELECT l.app AS from_app, u.app AS to_app, any_value(l.lost_users) AS lost_users, count(*) AS users,
  count(*) FILTER (WHERE NOT u.before) AS new_users, count(*) / any_value(l.lost_users) AS share
FROM lost l JOIN used u ON u.tdid = l.tdid AND u.after GROUP BY l.app, u.app
"""


def run_app_sessions(spark, tables_dir) -> DataFrame:
    """Sessions of every user in the tracked apps, from the raw event log."""
    inputs = RawInputs(spark, tables_dir)
    return usage.app_sessions(inputs.tables["app_events"], inputs.app_keys)


def run_last_known_device(spark, tables_dir) -> DataFrame:
    """Daily rows with the device model that each user was last known to have."""
    rows = StudyInputs(spark, tables_dir).activity
    columns = ["tdid", "appKey", "receiveTime", "standardModel", "freq", "day"]
    return usage.last_known_device(rows.select(columns))


def run_app_switching(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Which other apps the users that an app lost are active in, over all apps of the raw log."""
    raw = TableFolder(spark, tables_dir)["app_events"]
    return usage.app_switching(raw, SWITCHING_WATCH_DAY, study.period, study.label_period)
