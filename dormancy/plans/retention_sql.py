"""Check SQL (DuckDB dialect) for the jobs in ``retention_jobs``."""

from __future__ import annotations

from dormancy.operators.vectors import MODEL_FEATURES
from dormancy.plans.feature_sql import (
    BUSIEST_APP,
    LABEL_PERIOD,
    ROLLING_SEGMENTS,
    WATCH_DAY,
    labeled_features_sql,
    single_segment,
)

LABEL_WINDOW_RETENTION_SQL = labeled_features_sql(single_segment(), with_label=False) + f"""
, users AS (SELECT DISTINCT tdid FROM f),
days AS (
  SELECT CAST(i AS INTEGER) AS day_offset, CAST({WATCH_DAY} + CAST(i AS INTEGER) AS DATE) AS day
  FROM range(0, {LABEL_PERIOD}) t(i)
),
act AS (
  SELECT day, count(DISTINCT tdid) AS n FROM activity_days
  WHERE appKey = {BUSIEST_APP} AND tdid IN (SELECT tdid FROM users)
    AND day BETWEEN {WATCH_DAY} AND {WATCH_DAY} + {LABEL_PERIOD - 1}
  GROUP BY day
)
SELECT day_offset, days.day, CAST((SELECT count(*) FROM users) AS BIGINT) AS users,
       CAST(coalesce(act.n, 0) AS BIGINT) AS active_users,
       CASE WHEN (SELECT count(*) FROM users) > 0
            THEN coalesce(act.n, 0) / (SELECT count(*) FROM users) END AS retention
FROM days LEFT JOIN act USING (day)
"""

INSTALL_COHORT_RETENTION_SQL = f"""
WITH rows AS (
  SELECT tdid, receiveTime, installTime FROM activity_days
  WHERE appKey = {BUSIEST_APP} AND tdid IS NOT NULL
),
cohorts AS (
  SELECT tdid, CAST(date_trunc('week', min(installTime)) AS DATE) AS cohort_week
  FROM rows WHERE installTime > DATE '1970-01-01' GROUP BY tdid
),
weeks AS (
  SELECT DISTINCT r.tdid, c.cohort_week,
         CAST((CAST(date_trunc('week', r.receiveTime) AS DATE) - c.cohort_week) / 7 AS INTEGER) AS week_offset
  FROM rows r JOIN cohorts c USING (tdid)
),
active AS (
  SELECT cohort_week, week_offset, count(*) AS active_users FROM weeks
  WHERE week_offset >= 0 GROUP BY ALL
),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY ALL)
SELECT cohort_week, week_offset, CAST(active_users AS BIGINT) AS active_users,
       CAST(cohort_users AS BIGINT) AS cohort_users, active_users / cohort_users AS retention
FROM active JOIN sizes USING (cohort_week)
"""

CHURN_RATE_BY_WATCH_DAY_SQL = labeled_features_sql(ROLLING_SEGMENTS) + """
SELECT w AS watch_day, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT tdid) AS BIGINT) AS users,
       CAST(count(DISTINCT tdid) FILTER (WHERE label = 1.0) AS BIGINT) AS churned_users,
       count(DISTINCT tdid) FILTER (WHERE label = 1.0) / count(DISTINCT tdid) AS churn_rate
FROM lf GROUP BY w
"""

CHURN_BY_DEVICE_SEGMENT_SQL = labeled_features_sql(single_segment()) + """
SELECT d.price_range, d.hardware_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT lf.tdid) AS BIGINT) AS users,
       CAST(count(DISTINCT lf.tdid) FILTER (WHERE label = 1.0) AS BIGINT) AS churned_users,
       count(DISTINCT lf.tdid) FILTER (WHERE label = 1.0) / count(DISTINCT lf.tdid) AS churn_rate
FROM lf LEFT JOIN device_models d ON lf.standardModel = d.standard_model
GROUP BY d.price_range, d.hardware_type
"""


def _drift_sql() -> str:
    from dormancy.operators.vectors import MODEL_FEATURES

    unpivot = " UNION ALL ".join(
        f"SELECT w, '{n}' AS feature, CAST({n} AS DOUBLE) AS value FROM lf" for n in MODEL_FEATURES
    )
    return labeled_features_sql(ROLLING_SEGMENTS) + f"""
, v AS ({unpivot})
SELECT w AS watch_day, feature, CAST(count(value) AS BIGINT) AS rows, avg(value) AS mean,
       stddev_pop(value) AS stddev, min(value) AS min, max(value) AS max
FROM v GROUP BY w, feature
"""


FEATURE_DRIFT_REPORT_SQL = _drift_sql()

CHURNER_RETURN_RATE_SQL = labeled_features_sql(ROLLING_SEGMENTS) + f"""
, churned AS (SELECT DISTINCT w, tdid FROM lf WHERE label = 1.0),
grid AS (
  SELECT CAST(DATE '2026-04-29' + 7 * CAST(k AS INTEGER) AS DATE) AS w, CAST(n AS INTEGER) AS weeks
  FROM range(0, 13) a(k), range(1, 5) b(n)
),
users AS (SELECT w, count(*) AS n FROM churned GROUP BY w),
back AS (
  SELECT g.w, g.weeks, count(DISTINCT c.tdid) AS n
  FROM grid g JOIN churned c ON c.w = g.w
  JOIN activity_days a ON a.tdid = c.tdid AND a.appKey = {BUSIEST_APP}
   AND a.day BETWEEN g.w + 7 AND g.w + 6 + 7 * g.weeks
  GROUP BY g.w, g.weeks
)
SELECT g.w AS watch_day, g.weeks, coalesce(u.n, 0) AS churned_users, coalesce(b.n, 0) AS returned_users,
       CASE WHEN u.n > 0 THEN coalesce(b.n, 0) / u.n END AS return_rate
FROM grid g LEFT JOIN users u ON u.w = g.w LEFT JOIN back b ON b.w = g.w AND b.weeks = g.weeks
"""

_OUTAGE_APP = BUSIEST_APP.replace("activity_days", "activity_outages")
_OUTAGE_SERIES = (
    f"SELECT {_OUTAGE_APP} AS seg_app, CAST(DATE '2026-05-20' + 7 * CAST(k AS INTEGER) AS DATE) AS w, 14 AS p "
    "FROM range(0, 14) t(k)"
)

LABELS_AROUND_OUTAGES_SQL = labeled_features_sql(_OUTAGE_SERIES, source="activity_outages") + """
, held AS (SELECT DISTINCT day FROM activity_outages WHERE appKey = (SELECT min(seg_app) FROM seg)),
gaps AS (
  SELECT w, CAST(14 - count(day) FILTER (WHERE day < w) AS INTEGER) AS before,
         CAST(7 - count(day) FILTER (WHERE day >= w) AS INTEGER) AS after
  FROM seg LEFT JOIN held ON day BETWEEN w - 14 AND w + 6 GROUP BY w
),
counts AS (SELECT w, count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS churned FROM lf GROUP BY w)
SELECT w AS watch_day, before AS missing_observation_days, after AS missing_label_days,
       before + after = 0 AS usable,
       CASE WHEN before + after = 0 THEN coalesce(n, 0) END AS labeled_rows,
       CASE WHEN before + after = 0 THEN coalesce(churned, 0) END AS churned_rows
FROM gaps LEFT JOIN counts USING (w)
"""

DAYS_UNTIL_RETURN_SQL = """
WITH active AS (SELECT DISTINCT appKey, tdid, day FROM activity_days WHERE tdid IS NOT NULL),
waits AS (
  SELECT appKey, day, lead(day) OVER (PARTITION BY appKey, tdid ORDER BY day) AS back,
         (SELECT max(day) FROM activity_days) AS last
  FROM active
),
lengths AS (SELECT appKey, CAST(coalesce(back, last) - day AS INTEGER) AS days, back FROM waits),
ended AS (SELECT appKey, days, count(*) AS returned FROM lengths WHERE back IS NOT NULL GROUP BY appKey, days),
risk AS (
  SELECT e.appKey, e.days, count(*) AS at_risk, any_value(e.returned) AS returned
  FROM ended e JOIN lengths l ON l.appKey = e.appKey AND l.days >= e.days GROUP BY e.appKey, e.days
)
SELECT appKey, days, at_risk, returned,
       (SELECT product(1 - s.returned / s.at_risk) FROM risk s WHERE s.appKey = r.appKey AND s.days <= r.days) AS still_away
FROM risk r
"""

FEATURE_DISTRIBUTION_SHIFT_SQL = labeled_features_sql(ROLLING_SEGMENTS) + f"""
, long AS (
  UNPIVOT (SELECT w, {", ".join(f"round(CAST({name} AS DOUBLE), 9) AS {name}" for name in MODEL_FEATURES)} FROM lf)
  ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE value
),
shares AS (
  SELECT w, feature, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY w, feature ORDER BY value) AS up_to,
         sum(count(*)) OVER (PARTITION BY w, feature) AS total
  FROM long GROUP BY w, feature, value
),
days AS (SELECT DISTINCT w FROM seg WHERE w > (SELECT min(w) FROM seg)),
points AS (
  SELECT d.w, s.feature, s.value FROM days d JOIN shares s ON s.w IN (d.w, d.w - 7)
),
apart AS (
  SELECT p.w, p.feature,
    coalesce((SELECT max(up_to / total) FROM shares s WHERE s.w = p.w AND s.feature = p.feature AND s.value <= p.value), 0)
    - coalesce((SELECT max(up_to / total) FROM shares s WHERE s.w = p.w - 7 AND s.feature = p.feature AND s.value <= p.value), 0) AS gap
  FROM points p
)
SELECT d.w AS watch_day, f.feature,
       CASE WHEN EXISTS (FROM lf WHERE w = d.w) AND EXISTS (FROM lf WHERE w = d.w - 7) THEN max(abs(a.gap)) END AS distance
FROM days d CROSS JOIN (SELECT unnest({MODEL_FEATURES}) AS feature) f
LEFT JOIN apart a ON a.w = d.w AND a.feature = f.feature
GROUP BY d.w, f.feature
"""

CHURN_ALERTS_SQL = """
WITH active AS (SELECT DISTINCT tdid, appKey, day FROM activity_days WHERE tdid IS NOT NULL),
spells AS (SELECT *, lead(day) OVER (PARTITION BY tdid, appKey ORDER BY day) AS following FROM active)
SELECT tdid, appKey, day AS last_day, CAST(day + 8 AS DATE) AS alert_day FROM spells
WHERE (following IS NULL OR following > day + 7) AND day + 8 <= (SELECT max(day) FROM activity_days)
"""
