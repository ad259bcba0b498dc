"""Sliding-window counts and rankings against a plain count of made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamsight.operators.windows import sliding_counts, top_n_sliding
from streamsight.plans import behavior, lateness
from streamsight.schemas import USER_BEHAVIOR


@pytest.mark.parametrize("n", [1, 3, 50])
def test_windows_equal_a_plain_count(spark, n):
    start = dt.datetime(1970, 1, 1)
    # Gaps of many lengths, busy and rare keys, ties, repeated rows, a null key and times before 1970.
    rows = [(None if i % 31 == 0 else str(i * i % 23), i * i * 7 % 400 - 60) for i in range(300)] + [("busy", s) for s in range(0, 300, 4)] * 2
    df = spark.createDataFrame([(k, start + dt.timedelta(seconds=s)) for k, s in rows], "key string, ts timestamp").repartition(3)
    plain = Counter((end, k) for k, s in rows for end in range(s // 5 * 5 + 5, s // 5 * 5 + 35, 5))
    second = F.unix_seconds("window_end").alias("end")
    got = {(r.end, r.key): r.cnt for r in sliding_counts(df, "key", "ts", 30, 5).select(second, "key", "cnt").collect()}
    assert got == plain
    ranked = {}
    for (end, k), cnt in sorted(plain.items(), key=lambda x: (x[0][0], -x[1], x[0][1] is not None, x[0][1] or "")):
        ranked.setdefault(end, []).append((k, cnt))
    expected = {(end, i + 1, *pair) for end, pairs in ranked.items() for i, pair in enumerate(pairs[:n])}
    top = top_n_sliding(df, "key", "ts", 30, 5, n).select(second, "rnk", "key", "cnt").collect()
    assert len(top) == len(expected) and {tuple(r) for r in top} == expected


def test_late_corrections_order_panes_and_not_events(spark):
    plan = lateness.late_view_corrections_of(spark.createDataFrame([], USER_BEHAVIOR).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert not any("event_id" in line for line in windows)
