"""Visits, sign-in runs and takeovers on made-up events with the rows written out by hand."""

from __future__ import annotations

import datetime as dt

from streamsight.plans import login
from streamsight.schemas import LOGIN_EVENTS, USER_BEHAVIOR

START = dt.datetime(2026, 3, 2)


def _at(second: int) -> dt.datetime:
    return START + dt.timedelta(seconds=second)


def _logins(spark, events):
    """Made-up attempts of account 7: ``(event_id, second, event_type)``, address by id."""
    return spark.createDataFrame([(i, 7, f"10.0.0.{i}", kind, _at(s)) for i, s, kind in events], LOGIN_EVENTS)


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_runs_cross_hours_and_end_at_other_events_and_gaps(spark):
    logins = _logins(spark, [(1, 3598, "fail"), (2, 3599, "fail"), (2, 3599, "fail"), (3, 3600, "fail"),
                             (4, 3602, "fail"), (5, 3603, "success"), (6, 3603, "fail"), (7, 3604, "fail"),
                             (8, 7200, "fail"), (9, 7200, "FAIL"), (10, 7201, "fail")])
    assert _rows(login.login_fail_runs_of(logins)) == [
        (7, _at(3598), _at(3600), 3, 3, 1), (7, _at(3603), _at(3604), 2, 2, 6)]
    pairs = login.login_fail_consecutive_of(logins).select("first_event_id", "second_event_id")
    assert _rows(pairs) == [(1, 2), (2, 3), (6, 7)]


def test_takeover_needs_two_failures_just_before(spark):
    logins = _logins(spark, [(1, 0, "fail"), (2, 7170, "fail"), (2, 7170, "fail"), (3, 7201, "success"),
                             (4, 7202, "fail"), (5, 7203, "success"), (6, 9000, "fail"), (7, 9001, "fail"),
                             (8, 9061, "success")])
    flagged = login.login_fail_then_success_of(logins)
    assert [tuple(r) for r in flagged.collect()] == [(3, 7, _at(7201), "10.0.0.3", _at(7170), "10.0.0.2")]

    day = 24 * 3600
    buys = [(21, 7200, "buy"), (22, 7201, "buy"), (22, 7201, "buy"), (23, 7202, "pv"), (24, 7200 + day, "buy"), (25, 7201 + day, "buy")]
    behaviors = spark.createDataFrame([(i, 7, 5, 1, kind, _at(s)) for i, s, kind in buys], USER_BEHAVIOR)
    found = login.purchases_after_takeover_of(logins, behaviors)
    assert _rows(found.select("event_id", "item_id", "sign_in_event_id", "sign_in_ip")) == [
        (22, 5, 3, "10.0.0.3"), (24, 5, 3, "10.0.0.3")]
