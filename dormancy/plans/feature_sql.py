"""Check SQL (DuckDB dialect) for the window, feature and label jobs.

Each constant states, over the stored tables, what the matching ``run_*``
job in ``feature_jobs`` returns; the tests compare the two.  A "segment" is
one (watch day ``w``, window length ``p``) pair, optionally per app, so one
template covers single windows, several lengths and series of watch days.
"""

from __future__ import annotations

BUSIEST_APP = (
    "(SELECT appKey FROM activity_days WHERE appKey IS NOT NULL "
    "GROUP BY appKey ORDER BY count(*) DESC, appKey LIMIT 1)"
)
WATCH_DAY = "DATE '2026-08-15'"
PERIOD = 14
LABEL_PERIOD = 7

FEATURE_OUTPUT = (
    "tdid, tMean, tMax, tMin, tVar, fMean, fMax, fMin, fVar, fSum, fPeriodActive, "
    "fDayActive, tNearUseDiff, standardModel, tAliveTime"
)


def single_segment(w: str = WATCH_DAY, p: int = PERIOD, app: str = BUSIEST_APP) -> str:
    """SQL for one segment: the app, the watch day and the window length."""
    return f"SELECT {app} AS seg_app, {w} AS w, {p} AS p"


def labeled_features_sql(
    segments: str,
    source: str = "activity_days",
    label_period: int = LABEL_PERIOD,
    min_active: int = 2,
    min_tenure: int = 7,
    with_label: bool = True,
) -> str:
    """CTEs ``seg, lb, r, g, s, pr, f`` (and ``la, lf`` with labels) for the segments.

    ``segments`` yields ``seg_app, w, p``; rows of ``source`` join a segment
    by app and by day folder.  The returned text ends with the CTE list, so
    callers append ``SELECT ... FROM f`` or ``FROM lf``.
    """
    keys = "seg_app, w, p"
    label_ctes = f""",
la AS (
  SELECT DISTINCT seg.seg_app, seg.w, seg.p, a.tdid
  FROM {source} a JOIN seg ON a.appKey = seg.seg_app
   AND a.day BETWEEN seg.w AND seg.w + {label_period - 1}
  WHERE a.tdid IS NOT NULL
),
lf AS (
  SELECT f.*, CASE WHEN la.tdid IS NULL THEN 1.0 ELSE 0.0 END AS label
  FROM f LEFT JOIN la USING ({keys}, tdid)
)""" if with_label else ""
    return f"""WITH seg AS ({segments}),
lb AS (
  SELECT seg.seg_app, seg.w, seg.p, a.tdid, a.receiveTime, a.installTime, a.standardModel, a.freq
  FROM {source} a JOIN seg ON a.appKey = seg.seg_app
   AND a.day BETWEEN seg.w - seg.p AND seg.w - 1
   AND a.receiveTime < seg.w
  WHERE a.tdid IS NOT NULL
),
r AS (
  SELECT {keys}, tdid, receiveTime, installTime, standardModel, CAST(sum(freq) AS BIGINT) AS freq
  FROM lb GROUP BY {keys}, tdid, receiveTime, installTime, standardModel
),
g AS (
  SELECT *, CAST(receiveTime - lag(receiveTime) OVER (
      PARTITION BY {keys}, tdid
      ORDER BY receiveTime ASC NULLS FIRST, installTime ASC NULLS FIRST, standardModel ASC NULLS FIRST
    ) AS INTEGER) AS gap
  FROM r
),
s AS (
  SELECT {keys}, tdid,
    avg(gap) AS tMean, CAST(max(gap) AS DOUBLE) AS tMax, CAST(min(gap) AS DOUBLE) AS tMin,
    var_pop(gap) AS tVar,
    avg(freq) AS fMean, CAST(max(freq) AS DOUBLE) AS fMax, CAST(min(freq) AS DOUBLE) AS fMin,
    var_pop(freq) AS fVar, CAST(sum(freq) AS DOUBLE) AS fSum,
    CAST(count(*) AS BIGINT) AS fPeriodActive,
    CAST(sum(freq) AS DOUBLE) / p AS fDayActive,
    CAST(w - max(receiveTime) AS DOUBLE) AS tNearUseDiff,
    max(receiveTime) AS last_day
  FROM g GROUP BY {keys}, tdid
  HAVING count(*) > {min_active}
),
pr AS (SELECT DISTINCT {keys}, tdid, installTime, standardModel FROM r),
f AS (
  SELECT s.*, pr.standardModel, CAST(s.last_day - pr.installTime AS DOUBLE) AS tAliveTime
  FROM s JOIN pr USING ({keys}, tdid)
  WHERE s.last_day - pr.installTime > {min_tenure}
){label_ctes}
"""


SINGLE = single_segment()

LOOKBACK_WINDOW_SQL = f"""
SELECT * FROM activity_days
WHERE appKey = {BUSIEST_APP}
  AND day BETWEEN {WATCH_DAY} - {PERIOD} AND {WATCH_DAY} - 1
  AND receiveTime < {WATCH_DAY}
"""

LOOKAHEAD_WINDOW_SQL = f"""
SELECT * FROM activity_days
WHERE appKey = {BUSIEST_APP}
  AND day BETWEEN {WATCH_DAY} AND {WATCH_DAY} + {LABEL_PERIOD - 1}
"""

SCAN_DAY_RANGE_SQL = """
SELECT * FROM activity_days WHERE day BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
"""

WINDOW_COVERAGE_SQL = f"""
WITH days AS (
  SELECT CAST({WATCH_DAY} - {PERIOD} + CAST(i AS INTEGER) AS DATE) AS day
  FROM range(0, {PERIOD + LABEL_PERIOD}) t(i)
),
c AS (
  SELECT day, count(*) AS n FROM activity_days WHERE appKey = {BUSIEST_APP} GROUP BY day
)
SELECT days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS rows, coalesce(c.n, 0) > 0 AS covered,
       days.day >= {WATCH_DAY} AS in_label
FROM days LEFT JOIN c USING (day)
"""

_BASE = labeled_features_sql(SINGLE, with_label=False)
_BASE_LABELED = labeled_features_sql(SINGLE)

USER_DAY_ROLLUP_SQL = _BASE + "SELECT tdid, receiveTime, installTime, standardModel, freq FROM r"

ACTIVITY_GAPS_SQL = _BASE + "SELECT tdid, receiveTime, installTime, standardModel, freq, gap FROM g"

USER_GAP_STATS_SQL = _BASE + """
SELECT tdid, avg(gap) AS tMean, CAST(max(gap) AS DOUBLE) AS tMax, CAST(min(gap) AS DOUBLE) AS tMin,
       var_pop(gap) AS tVar
FROM g GROUP BY tdid
"""

USER_FREQUENCY_STATS_SQL = _BASE + f"""
SELECT tdid, avg(freq) AS fMean, CAST(max(freq) AS DOUBLE) AS fMax, CAST(min(freq) AS DOUBLE) AS fMin,
       var_pop(freq) AS fVar, CAST(sum(freq) AS DOUBLE) AS fSum, CAST(count(*) AS BIGINT) AS fPeriodActive,
       CAST(sum(freq) AS DOUBLE) / {PERIOD} AS fDayActive
FROM r GROUP BY tdid
"""

USER_RECENCY_SQL = _BASE + f"""
SELECT tdid, max(receiveTime) AS last_day, CAST({WATCH_DAY} - max(receiveTime) AS DOUBLE) AS tNearUseDiff
FROM r GROUP BY tdid
"""

USER_TENURE_SQL = _BASE + """
, u AS (SELECT tdid, max(receiveTime) AS last_day FROM r GROUP BY tdid)
SELECT DISTINCT r.tdid, r.installTime, CAST(u.last_day - r.installTime AS DOUBLE) AS tAliveTime
FROM r JOIN u USING (tdid)
"""

WINDOW_USER_PROFILES_SQL = _BASE + "SELECT DISTINCT tdid, installTime, standardModel FROM lb"

ACTION_FEATURES_SQL = _BASE + f"SELECT {FEATURE_OUTPUT} FROM f"

FEATURE_COUNT_REPORT_SQL = _BASE + "SELECT CAST(count(*) AS BIGINT) AS rows FROM f"

ACTIVE_USERS_SQL = f"""
SELECT DISTINCT tdid, 0.0 AS label FROM activity_days
WHERE appKey = {BUSIEST_APP}
  AND day BETWEEN {WATCH_DAY} AND {WATCH_DAY} + {LABEL_PERIOD - 1}
  AND tdid IS NOT NULL
"""

LABEL_FEATURES_SQL = _BASE_LABELED + f"SELECT {FEATURE_OUTPUT}, label FROM lf"

SAVE_INTERMEDIATES_SQL = LABEL_FEATURES_SQL

LABEL_BALANCE_SQL = _BASE_LABELED + """
SELECT k.label, CAST(count(lf.tdid) AS BIGINT) AS rows, CAST(count(DISTINCT lf.tdid) AS BIGINT) AS users
FROM (VALUES (0.0), (1.0)) k(label) LEFT JOIN lf ON lf.label = k.label
GROUP BY k.label
"""

CHURNED_USERS_SQL = _BASE_LABELED + """
SELECT DISTINCT lf.tdid, s.last_day, s.tNearUseDiff
FROM lf JOIN (SELECT tdid, max(receiveTime) AS last_day,
                     CAST(any_value(w) - max(receiveTime) AS DOUBLE) AS tNearUseDiff
              FROM r GROUP BY tdid) s USING (tdid)
WHERE lf.label = 1.0
"""

MULTI_WINDOW_SEGMENTS = " UNION ALL ".join(
    single_segment(p=p) for p in (2, 14, 30)
)

FEATURES_MULTI_WINDOW_SQL = labeled_features_sql(MULTI_WINDOW_SEGMENTS, with_label=False) + (
    f"SELECT CAST(p AS INTEGER) AS period, {FEATURE_OUTPUT} FROM f"
)

ALL_APP_SEGMENTS = (
    f"SELECT DISTINCT appKey AS seg_app, {WATCH_DAY} AS w, {PERIOD} AS p "
    "FROM activity_days WHERE appKey IS NOT NULL"
)

FEATURES_ALL_APPS_SQL = labeled_features_sql(ALL_APP_SEGMENTS, with_label=False) + (
    f"SELECT seg_app AS appKey, {FEATURE_OUTPUT} FROM f"
)

ROLLING_SEGMENTS = (
    f"SELECT {BUSIEST_APP} AS seg_app, CAST(DATE '2026-04-29' + 7 * CAST(k AS INTEGER) AS DATE) AS w, {PERIOD} AS p "
    "FROM range(0, 17) t(k)"
)

FEATURES_ROLLING_WATCH_DAYS_SQL = labeled_features_sql(ROLLING_SEGMENTS) + (
    f"SELECT w AS watch_day, {FEATURE_OUTPUT}, label FROM lf"
)

USER_TIMELINES_SQL = _BASE + """
SELECT tdid,
       list({'day': receiveTime, 'freq': freq}
            ORDER BY receiveTime ASC NULLS FIRST, installTime ASC NULLS FIRST,
                     standardModel ASC NULLS FIRST) AS timeline,
       CAST(count(*) AS BIGINT) AS n
FROM r GROUP BY tdid
"""
