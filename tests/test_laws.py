"""The stated laws of the sign-in and order rules, on small made-up event lists."""

from __future__ import annotations

import datetime as dt

from streamsight.plans import login, orders

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)
LOGIN = "event_id bigint, user_id bigint, ip string, event_type string, ts timestamp"
ORDER = "event_id bigint, order_id bigint, event_type string, ts timestamp"


def _logins(spark, events):
    # Made-up sign-in attempts: (seconds after T0, type), one user, ids in list order.
    rows = [(i + 1, 1, f"10.0.0.{i}", kind, T0 + dt.timedelta(seconds=s)) for i, (s, kind) in enumerate(events)]
    return spark.createDataFrame(rows, LOGIN)


def test_burst_law(spark):
    out = login.login_fail_burst_of(_logins(spark, [(0, "fail"), (1, "fail"), (3, "fail"), (4, "fail")])).collect()
    assert [(r.ts, r.fail_count) for r in out] == [(T0, 2)]
    assert login.login_fail_burst_of(_logins(spark, [(0, "fail"), (3, "fail")])).count() == 0
    assert login.login_fail_burst_of(_logins(spark, [(0, "fail"), (2, "fail")])).count() == 1


def test_burst_counts_redelivery_once(spark):
    events = _logins(spark, [(0, "fail"), (1, "fail")])
    out = login.login_fail_burst_of(events.unionByName(events)).collect()
    assert [r.fail_count for r in out] == [2]


def test_consecutive_law(spark):
    pairs = login.login_fail_consecutive_of(
        _logins(spark, [(0, "fail"), (1, "fail"), (3, "fail"), (4, "fail")])).collect()
    assert sorted((r.first_ts, r.second_ts) for r in pairs) == [
        (T0, T0 + dt.timedelta(seconds=1)), (T0 + dt.timedelta(seconds=3), T0 + dt.timedelta(seconds=4))]
    assert login.login_fail_consecutive_of(_logins(spark, [(0, "fail"), (1, "success"), (1, "fail")])).count() == 0
    assert login.login_fail_consecutive_of(_logins(spark, [(0, "fail"), (2, "fail")])).count() == 0
    assert login.login_fail_consecutive_of(_logins(spark, [(0, "fail"), (1, "FAIL")])).count() == 0


def test_payment_deadline_law(spark):
    # Made-up orders: 1 paid at 899 s, 2 paid at 900 s, 3 paid before its creation in
    # the same second, 4 created twice and paid once.
    rows = [
        (1, 1, "create", T0), (2, 1, "pay", T0 + dt.timedelta(seconds=899)),
        (3, 2, "create", T0), (4, 2, "pay", T0 + dt.timedelta(seconds=900)),
        (5, 3, "pay", T0), (6, 3, "create", T0),
        (7, 4, "create", T0), (8, 4, "create", T0 + dt.timedelta(seconds=10)),
        (9, 4, "pay", T0 + dt.timedelta(seconds=20)),
    ]
    out = {r.create_event_id: r.status for r in
           orders.payment_outcomes_of(spark.createDataFrame(rows, ORDER)).collect()}
    assert out == {1: "success", 3: "timeout", 6: "timeout", 7: "success", 8: "success"}
