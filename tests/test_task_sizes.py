"""Jobs over long tables keep what one task holds small."""

from __future__ import annotations

import datetime as dt
import re

from streamsight.plans import behavior, journeys

START = dt.datetime(2026, 3, 2, 10)


def _events(spark, rows):
    """Event, user, item, behavior and minute, all made up for the test."""
    return spark.createDataFrame([(e, u, i, 7, b, START + dt.timedelta(minutes=m)) for e, u, i, b, m in rows], "event_id long, user_id long, item_id long, category_id long, behavior string, ts timestamp")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_hold_no_table_of_events(spark):
    rows = [(1, 1, 5, "pv", 0), (1, 1, 5, "pv", 0), (2, 1, 5, "buy", 30), (3, 1, 6, "pv", 61), (3, 1, 6, "pv", 61), (4, 2, 5, "cart", 3), (5, 1, 5, "pv", 0)]
    found = journeys.user_sessions_of(_events(spark, rows))
    assert "event_id" in _plan(found)
    assert not [line for line in _plan(found).splitlines() if "HashAggregate" in line and "event_id" in line]
    at = [START + dt.timedelta(minutes=m) for m in (0, 30, 61, 3)]
    assert sorted(map(tuple, found.collect())) == [(1, at[0], at[1], 3, 2, 1, 1), (1, at[2], at[2], 1, 1, 0, 1), (2, at[3], at[3], 1, 0, 0, 1)]


def _times_as_many(spark, ranked) -> list[int]:
    return [int(n) // int(spark.conf.get("spark.sql.shuffle.partitions")) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", _plan(ranked))]


def test_windows_ranked_by_category_lie_in_more_partitions(spark):
    ranked = behavior.hot_items_per_category_of(_events(spark, [(1, 1, 5, "pv", 0), (2, 1, 6, "pv", 1), (3, 2, 6, "pv", 2)]))
    assert _times_as_many(spark, ranked) == [4]
    assert ranked.count() == 24


def test_ranked_windows_lie_in_more_partitions(spark):
    ranked = behavior.hot_items_of(_events(spark, [(1, 1, 5, "pv", 0), (2, 1, 6, "pv", 1), (3, 2, 6, "pv", 2)]))
    assert set(_times_as_many(spark, ranked)) == {4}
    assert [tuple(r)[1:] for r in ranked.orderBy("window_end", "rnk").limit(2).collect()] == [(1, 6, 2), (2, 5, 1)]


def test_counted_windows_lie_in_more_partitions(spark):
    events = _events(spark, [(1, 1, 5, "pv", 0), (2, 1, 5, "pv", 1)])
    assert _times_as_many(spark, behavior.item_window_counts_of(events)) == [4]
    assert [r.cnt for r in behavior.item_window_counts_of(events).collect()] == 12 * [2]


def test_trending_items_lie_in_more_partitions(spark):
    trending = behavior.trending_items_of(_events(spark, [(1, 1, 5, "pv", 0), (2, 1, 5, "pv", 1)]))
    assert _times_as_many(spark, trending) == [4]
    assert [tuple(r)[1:] for r in trending.collect()] == [(1, 5, 2, 0, 2)]
