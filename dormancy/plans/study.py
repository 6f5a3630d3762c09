"""Settings of a churn study and access to its input tables."""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from dormancy.functions.dates import as_date
from dormancy.operators.features import action_features
from dormancy.operators.labels import active_users, label_features
from dormancy.operators.vectors import MODEL_FEATURES
from dormancy.operators.windows import (
    CoverageError,
    busiest_app,
    lookahead_window,
    lookback_window,
    require_label_coverage,
    window_coverage,
)
from dormancy.sources.tables import TableFolder


LOG = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class Study:
    """One churn study: which app, which watch day and how to model it.

    ``app_key=None`` picks the app with the most daily activity rows.
    """

    watch_day: dt.date = dt.date(2026, 8, 15)
    period: int = 14
    label_period: int = 7
    min_active: float = 2
    min_tenure: float = 7
    app_key: str | None = None
    retained_ratio: float = 0.1
    train_share: float = 0.7
    num_trees: int = 20
    max_depth: int = 5
    max_categories: int = 4
    seed: int = 7
    tz: str = "UTC"
    feature_files: int | None = 6
    training_partitions: int = 8
    model_columns: tuple[str, ...] = tuple(MODEL_FEATURES)

    def __post_init__(self):
        object.__setattr__(self, "watch_day", as_date(self.watch_day))

    def replace(self, **changes) -> "Study":
        return dataclasses.replace(self, **changes)


DEFAULT_STUDY = Study()

# Observation lengths the project works with, in days.
STANDARD_PERIODS = [2, 14, 30]

# The standard calendar of the jobs' defaults, in one place: the weekly
# series of watch days for training data over time, the watch days of the
# model-transfer check, the watch day of features computed from the raw log
# (whose upload days come after the stored history), and the day ranges of
# the scan and backfill jobs.
SERIES_FIRST_WATCH_DAY = dt.date(2026, 4, 29)
SERIES_STEP_DAYS = 7
SERIES_COUNT = 17
TRANSFER_TRAIN_WATCH_DAY = dt.date(2026, 8, 1)
TRANSFER_SCORE_WATCH_DAY = dt.date(2026, 8, 15)
RAW_WATCH_DAY = dt.date(2026, 10, 16)
SWITCHING_WATCH_DAY = dt.date(2026, 10, 15)
DECAY_FIRST_WATCH_DAY = dt.date(2026, 8, 8)
DECAY_COUNT = 18
SCAN_RANGE = (dt.date(2026, 6, 1), dt.date(2026, 6, 30))
# Install days whose whole first week, late uploads included, is in the history.
FIRST_WEEK_RANGE = (dt.date(2026, 4, 1), dt.date(2026, 8, 23))
OUTAGE_FIRST_WATCH_DAY = dt.date(2026, 5, 20)
OUTAGE_COUNT = 14
RETURN_COUNT = 13
RETURN_WEEKS = 4
RISK_TRAIN_WATCH_DAY = dt.date(2026, 8, 25)
RISK_SCORE_WATCH_DAY = dt.date(2026, 10, 31)
BACKFILL_RANGE = (dt.date(2026, 9, 10), dt.date(2026, 9, 20))


class StudyInputs:
    """The tables of a study and the derived windows, resolved once."""

    def __init__(self, spark: SparkSession, tables_dir: str, study: Study = DEFAULT_STUDY):
        self.spark = spark
        self.tables = TableFolder(spark, tables_dir)
        self.study = study
        self._app_key = study.app_key

    @property
    def activity(self) -> DataFrame:
        return self.tables["activity_days"]

    @property
    def app_key(self) -> str:
        if self._app_key is None:
            self._app_key = busiest_app(self.activity)
        return self._app_key

    def lookback(self, watch_day: dt.date | None = None) -> DataFrame:
        s = self.study
        return lookback_window(self.activity, self.app_key, watch_day or s.watch_day, s.period)

    def lookahead(self, watch_day: dt.date | None = None) -> DataFrame:
        s = self.study
        return lookahead_window(
            self.activity, self.app_key, watch_day or s.watch_day, s.label_period
        )

    def features(self, watch_day: dt.date | None = None) -> DataFrame:
        s = self.study
        w = watch_day or s.watch_day
        return action_features(self.lookback(w), w, s.period, s.min_active, s.min_tenure)

    def check_coverage(self) -> None:
        """Log a warning when a day of the label window has no data for the app."""
        s = self.study
        coverage = window_coverage(self.activity, self.app_key, s.watch_day, s.period, s.label_period)
        try:
            require_label_coverage(coverage)
        except CoverageError as failed:
            LOG.warning("window coverage check failed: %s", failed)

    def labeled(self, watch_day: dt.date | None = None) -> DataFrame:
        w = watch_day or self.study.watch_day
        return label_features(self.features(w), active_users(self.lookahead(w)))


def labeled_features_from_daily(daily: DataFrame, app_key: str, study: Study) -> DataFrame:
    """Labeled churn features of one app from any daily activity DataFrame."""
    w = study.watch_day
    back = lookback_window(daily, app_key, w, study.period)
    ahead = lookahead_window(daily, app_key, w, study.label_period)
    feats = action_features(back, w, study.period, study.min_active, study.min_tenure)
    return label_features(feats, active_users(ahead))
