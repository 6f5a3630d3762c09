"""Laws that must hold for any input: layout independence, conservation, no leakage."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import DAILY_SCHEMA
from dormancy.operators.features import action_features, activity_gaps, user_day_rollup
from dormancy.operators.sampling import downsample_retained, train_test_split
from dormancy.operators.windows import lookback_window

W = dt.date(2017, 7, 1)
FIRST = dt.date(2017, 6, 10)

row = st.tuples(
    st.sampled_from(["u1", "u2", "u3", "u4", None]),
    st.integers(0, 28),  # day offset from FIRST
    st.sampled_from([dt.date(2017, 5, 1), dt.date(2017, 6, 20), dt.date(1970, 1, 1)]),
    st.sampled_from(["m1", "m2", None]),
    st.integers(1, 50),
    st.sampled_from([0, 0, 0, 1, 2]),  # receive date this many days before the folder day
)
tables = st.lists(row, min_size=1, max_size=60)

SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _activity(spark, rows):
    data = []
    for tdid, offset, install, model, freq, late in rows:
        day = FIRST + dt.timedelta(days=offset)
        data.append((tdid, "A", day - dt.timedelta(days=late), 1, install, "b", model, "x", freq, day))
    return spark.createDataFrame(data, DAILY_SCHEMA)


def _features(df):
    return sorted(
        (
            tuple(round(v, 9) if isinstance(v, float) else v for v in r)
            for r in action_features(lookback_window(df, "A", W, 14), W, 14).collect()
        ),
        key=repr,
    )


@SETTINGS
@given(rows=tables)
def test_layout_does_not_matter(spark, rows):
    df = _activity(spark, rows)
    assert _features(df) == _features(df.repartition(7).orderBy(F.rand(3)))


@SETTINGS
@given(rows=tables)
def test_rollup_keeps_every_event_and_gaps_span_the_window(spark, rows):
    window = lookback_window(_activity(spark, rows), "A", W, 14)
    rollup = user_day_rollup(window)
    total = window.where(F.col("tdid").isNotNull()).agg(F.sum("freq")).first()[0]
    assert rollup.agg(F.sum("freq")).first()[0] == total
    spans = activity_gaps(rollup).groupBy("tdid").agg(
        F.sum("gap").alias("g"), F.datediff(F.max("receiveTime"), F.min("receiveTime")).alias("span")
    )
    assert spans.where(F.coalesce(F.col("g"), F.lit(0)) != F.col("span")).count() == 0


@SETTINGS
@given(rows=tables, future=tables)
def test_data_from_the_watch_day_on_never_changes_features(spark, rows, future):
    df = _activity(spark, rows)
    # Future rows: folders from the watch day on, or received on or after it.
    shifted = [(t, 21 + o % 8, i, m, f, 0) for t, o, i, m, f, _ in future]
    late = _activity(spark, shifted).withColumn("day", F.lit(dt.date(2017, 6, 30)))
    later = df.unionByName(_activity(spark, shifted)).unionByName(
        late.withColumn("receiveTime", F.greatest(F.col("receiveTime"), F.lit(W)))
    )
    assert _features(df) == _features(later)


def _labeled(spark, n_users: int):
    return spark.createDataFrame(
        [(f"user{i}", float(i % 3 == 0)) for i in range(n_users) for _ in range(1 + i % 2)],
        "tdid STRING, label DOUBLE",
    )


def test_split_is_by_user_and_independent_of_layout(spark):
    labeled = _labeled(spark, 400)
    a = train_test_split(labeled, 0.7, 11)
    b = train_test_split(labeled.repartition(13), 0.7, 11)
    sides = a.groupBy("tdid").agg(F.count_distinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
    users = a.select("tdid", "split").distinct()
    train = users.where("split = 'train'").count()
    assert abs(train - 0.7 * 400) <= 4 * (0.21 * 400) ** 0.5 + 1
    assert a.count() == labeled.count()


def test_downsample_keeps_churners_and_whole_users(spark):
    labeled = _labeled(spark, 600)
    kept = downsample_retained(labeled, 0.1, 5)
    assert kept.where("label = 1.0").count() == labeled.where("label = 1.0").count()
    retained_users = labeled.where("label = 0.0").select("tdid").distinct().count()
    kept_users = kept.where("label = 0.0").select("tdid").distinct()
    k = kept_users.count()
    assert abs(k - 0.1 * retained_users) <= 4 * (retained_users * 0.09) ** 0.5 + 1
    whole = labeled.join(kept_users, "tdid", "left_semi").count()
    assert whole == kept.where("label = 0.0").count()
    assert sorted(kept.collect(), key=repr) == sorted(
        downsample_retained(labeled.repartition(9), 0.1, 5).collect(), key=repr
    )


raw_event = st.tuples(
    st.sampled_from(["d1", "d2", "d3", None]),
    st.integers(-2 * 86_400_000, 3 * 86_400_000),  # around 1970-01-01, both signs
    st.sampled_from([1, 2, None]),
    st.sampled_from(["A", "B", "a", None]),
    st.sampled_from([0, 3_600_000, None]),
    st.sampled_from(["m1", None]),
)


@SETTINGS
@given(events=st.lists(raw_event, min_size=1, max_size=40))
def test_extraction_keeps_every_tracked_event_whatever_the_layout(spark, events):
    from builders import raw_rows
    from dormancy.operators.extract import daily_activity

    rows = [(t, ms, p, app, inst, m, dt.date(1970, 1, 1)) for t, ms, p, app, inst, m in events]
    raw = raw_rows(spark, rows)
    kept = sum(1 for t, _, _, app, _, _ in events if t is not None and app == "A")
    a = daily_activity(raw, ["A"])
    b = daily_activity(raw.repartition(5), ["A"])
    assert (a.agg(F.sum("freq")).first()[0] or 0) == kept
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
