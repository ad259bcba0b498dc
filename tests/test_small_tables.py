"""Jobs over raw lines, sliding windows, reports and payments, on small made-up tables with results worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from streamsight.plans import behavior, ingest, login, orders
from streamsight.schemas import TABLE_SCHEMAS

START = dt.datetime(2026, 3, 2, 10)
EPOCH = int(START.replace(tzinfo=dt.timezone.utc).timestamp())
RULE = "=" * 36

BEHAVIOR_LINES = [
    (1, "a.csv", "user,item,category,behavior,time"),
    (2, "a.csv", f"1,10,5,pv,{EPOCH}"),
    (3, "a.csv", f" 2,10 ,5,pv,{EPOCH + 60}\r"),
    (4, "b.csv", None),
    (5, "b.csv", "1,10,5"),
    (6, "b.csv", f"3,11,5,pv,{EPOCH}000"),
    (7, "b.csv", f"3,11,5,PV,{EPOCH + 90},more"),
]


def at(second: float) -> dt.datetime:
    return START + dt.timedelta(seconds=second)


def _requests() -> list[tuple[int, str, int, str, str]]:
    """Line, address, second, method and URL; one address sends a burst, two lines are late."""
    chance = random.Random(7)
    found = [(i, f"10.0.0.{chance.randint(2, 9)}", 2 * i, chance.choice(["GET", "GET", "POST"]), f"/{chance.choice('abcdefgh')}") for i in range(60)]
    found += [(100 + i, "10.0.0.1", 121 + i // 3, "GET", f"/{i % 4}") for i in range(24)]
    return found + [(200, "10.0.0.3", 118, "GET", "/late"), (201, "10.0.0.3", 117, "get", "/late")]


REQUESTS = _requests()


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    chance = random.Random(3)
    views = [(i, i % 5, chance.choice([10, 10, 11, 12, 13]), 1, "pv" if i % 7 else "buy", at(chance.randint(0, 7200))) for i in range(300)]
    lines = [(i, "web-01", f"{ip} - - {at(s):%d/%m/%Y:%H:%M:%S} +0000 {method} {url}") for i, ip, s, method, url in REQUESTS]
    lines += [(300, "web-02", "10.0.0.1 - - 31/02/2026:10:00:00 +0000 GET /x"), (301, "web-02", "10.0.0.1 - -")]
    paid = [(1, 1, "create", at(0)), (2, 2, "create", at(1)), (3, 2, "pay", at(2)), (4, 3, "create", at(100)), (5, 1, "pay", at(1000)), (5, 1, "pay", at(1000)),
            (6, 4, "create", at(1000)), (7, 3, "pay", at(1899.5)), (8, 5, "create", at(5000)), (9, 5, "PAY", at(5001))]
    fails = [(1, 1, "1.1.1.1", "fail", at(0)), (2, 2, "1.1.1.1", "fail", at(1)), (2, 2, "1.1.1.1", "fail", at(1)), (3, 1, "1.1.1.1", "fail", at(30)),
             (4, 1, "2.2.2.2", "fail", at(0)), (5, 1, None, "fail", at(0)), (6, 1, None, "fail", at(0)), (7, 3, "2.2.2.2", "success", at(1))]
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = {"user_behavior": views, "behavior_lines": BEHAVIOR_LINES, "access_log": lines, "order_events": paid, "login_events": fails}
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns: str) -> list[tuple]:
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def windows(events: list[tuple[dt.datetime, object]], size_s: int, slide_s: int) -> dict[dt.datetime, Counter]:
    """Counts by window end, ends being multiples of ``slide_s``."""
    found: dict[dt.datetime, Counter] = {}
    for ts, key in events:
        second = (ts - START).total_seconds()
        first = math.floor(second / slide_s) * slide_s + slide_s
        for end in range(int(first), int(first) + size_s, slide_s):
            found.setdefault(at(end), Counter())[key] += 1
    return found


def ranked(counts: Counter, n: int) -> list[tuple]:
    return sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:n]


def test_behavior_lines_are_typed_or_rejected(spark, base):
    assert rows(ingest.ingest_behavior_lines(spark, base)) == [(2, 1, 10, 5, "pv", at(0)), (3, 2, 10, 5, "pv", at(60)), (7, 3, 11, 5, "PV", at(90))]
    reasons = {1: "bad_number", 4: "null_value", 5: "too_few_fields", 6: "time_out_of_range"}
    rejects = ingest.behavior_line_rejects(spark, base)
    assert {r.line_id: (r.source, r.value, r.reason) for r in rejects.collect()} == {i: (s, v, reasons[i]) for i, s, v in BEHAVIOR_LINES if i in reasons}
    assert [(r.window_end, r.item_id, r.cnt) for r in behavior.hot_items_from_lines(spark, base).orderBy("window_end").collect()] == [
        (at(300 * k), 10, 2) for k in range(1, 13)]


def test_access_lines_are_typed_or_rejected(spark, base):
    found = rows(ingest.ingest_access_log(spark, base))
    assert found == sorted((i, ip, "-", at(s), method, url) for i, ip, s, method, url in REQUESTS)
    assert rows(ingest.access_log_rejects(spark, base), "line_id", "reason") == [(300, "bad_time"), (301, "too_few_fields")]
    quality = {(r.input, r.source): (r.lines, r.accepted, r.rejected, r.reasons) for r in ingest.raw_source_quality(spark, base).collect()}
    assert quality == {
        ("behavior_lines", "a.csv"): (3, 2, 1, {"bad_number": 1}),
        ("behavior_lines", "b.csv"): (4, 1, 3, {"null_value": 1, "too_few_fields": 1, "time_out_of_range": 1}),
        ("access_log", "web-01"): (len(REQUESTS), len(REQUESTS), 0, {}),
        ("access_log", "web-02"): (2, 0, 2, {"bad_time": 1, "too_few_fields": 1})}


def test_items_by_sliding_hour(spark, base):
    events = [r for r in spark.read.parquet(f"{base}/user_behavior.parquet").collect() if r.behavior == "pv"]
    counts = windows([(r.ts, r.item_id) for r in events], 3600, 300)
    reports = {r.window_end: r.report for r in behavior.hot_items_report(spark, base).collect()}
    trending = []
    for end, now in counts.items():
        lines = [f"No{k + 1}:  商品 ID={item}  浏览量={n}" for k, (item, n) in enumerate(ranked(now, 3))]
        assert reports.pop(end) == "\n".join([RULE, f"时间: {end:%Y-%m-%d %H:%M:%S}.0", *lines, RULE, "", ""])
        before = counts.get(end - dt.timedelta(minutes=5), Counter())
        grown = sorted((before[i] - n, -n, i) for i, n in now.items() if n > before[i])[:3]
        trending += [(end, k + 1, i, -n, -n + less, -less) for k, (less, n, i) in enumerate(grown)]
    assert not reports
    assert rows(behavior.trending_items(spark, base)) == sorted(trending)
    daily = Counter(r.item_id for r in events)
    assert rows(behavior.approx_hot_items_daily(spark, base), "item_id", "approx_cnt", "day_views") == sorted((i, n, len(events)) for i, n in daily.items())
    users = {(r.hour_start, r.approx_users) for r in behavior.approx_hourly_unique_users(spark, base).collect()}
    assert users == {(at(0), 5), (at(3600), 5)}


def test_payments_of_any_order_and_delays(spark, base):
    assert rows(orders.order_status_unkeyed(spark, base), "create_event_id", "order_id", "status") == [
        (1, 2, "success"), (2, 2, "success"), (4, 3, "timeout"), (6, 3, "success"), (8, 5, "timeout")]
    day = START.date()
    # Order 1 is paid after 1000 s, order 2 after 1 s, order 3 after 1799.5 s.
    assert [tuple(r) for r in orders.order_payment_delay_quantiles(spark, base).collect()] == [(day, 3, 1000, 1799, 1799, 1799)]
    assert [tuple(r)[:5] for r in orders.approx_payment_delay_quantiles(spark, base).collect()] == [(day, 3, 1000, 1799, 1799)]


def test_addresses_with_failures_in_one_burst(spark, base):
    assert rows(login.login_fail_burst_by_ip(spark, base), "ip", "ts", "user_id", "fail_count", "users") == [("1.1.1.1", at(0), 1, 2, 2)]
