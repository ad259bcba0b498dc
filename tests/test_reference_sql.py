"""Every job with a plain SQL statement of its result matches that statement,
on the small tables and on the tables with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from streamsight.plans import baskets, behavior, erasure, journeys, lateness, login, orders, purchases
from tests.helpers import assert_same_rows, duck_result, spark_rows

CASES = [
    (behavior.item_window_counts, behavior.ITEM_WINDOW_COUNTS_SQL),
    (behavior.hot_items, behavior.HOT_ITEMS_SQL),
    (behavior.hot_categories, behavior.HOT_CATEGORIES_SQL),
    (behavior.hot_items_per_category, behavior.HOT_ITEMS_PER_CATEGORY_SQL),
    (behavior.item_hourly_counts, behavior.ITEM_HOURLY_COUNTS_SQL),
    (behavior.daily_top_bought_items, behavior.DAILY_TOP_BOUGHT_ITEMS_SQL),
    (behavior.item_behavior_funnel, behavior.ITEM_BEHAVIOR_FUNNEL_SQL),
    (behavior.hourly_behavior_summary, behavior.HOURLY_BEHAVIOR_SUMMARY_SQL),
    (behavior.daily_active_users, behavior.DAILY_ACTIVE_USERS_SQL),
    (behavior.item_hourly_unique_visitors, behavior.ITEM_HOURLY_UNIQUE_VISITORS_SQL),
    (behavior.user_behavior_dedup, behavior.USER_BEHAVIOR_DEDUP_SQL),
    (baskets.items_bought_together, baskets.ITEMS_BOUGHT_TOGETHER_SQL),
    (journeys.user_sessions, journeys.USER_SESSIONS_SQL),
    (journeys.cart_abandonment, journeys.CART_ABANDONMENT_SQL),
    (journeys.view_to_buy_conversion, journeys.VIEW_TO_BUY_CONVERSION_SQL),
    (journeys.user_item_latest, journeys.USER_ITEM_LATEST_SQL),
    (journeys.items_viewed_next, journeys.ITEMS_VIEWED_NEXT_SQL),
    (journeys.user_retention, journeys.USER_RETENTION_SQL),
    (lateness.late_behavior_rows, lateness.LATE_BEHAVIOR_ROWS_SQL),
    (lateness.late_view_corrections, lateness.LATE_VIEW_CORRECTIONS_SQL),
    (login.login_fail_burst, login.LOGIN_FAIL_BURST_SQL),
    (login.login_fail_consecutive, login.LOGIN_FAIL_CONSECUTIVE_SQL),
    (login.purchases_after_takeover, login.PURCHASES_AFTER_TAKEOVER_SQL),
    (login.attacking_ips, login.ATTACKING_IPS_SQL),
    (login.ip_many_users, login.IP_MANY_USERS_SQL),
    (login.login_user_daily_summary, login.LOGIN_USER_DAILY_SUMMARY_SQL),
    (login.login_event_dedup, login.LOGIN_EVENT_DEDUP_SQL),
    (orders.order_payment_status, orders.ORDER_PAYMENT_STATUS_SQL),
    (orders.order_timeout_daily, orders.ORDER_TIMEOUT_DAILY_SQL),
    (orders.late_payments, orders.LATE_PAYMENTS_SQL),
    (orders.orphan_payments, orders.ORPHAN_PAYMENTS_SQL),
    (orders.order_event_dedup, orders.ORDER_EVENT_DEDUP_SQL),
    (orders.order_paths, orders.ORDER_PATHS_SQL),
    (purchases.buyer_scores, purchases.BUYER_SCORES_SQL),
    (erasure.user_data_erasure, erasure.USER_DATA_ERASURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    actual = job(spark, base)
    expected = duck_result(base, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(spark_rows(actual), expected, list(actual.columns))
