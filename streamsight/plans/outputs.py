"""Jobs that write their results to tables, for scheduled runs.

Each takes the location of the input tables, the job's parameters and the
output locations, runs the analysis and writes it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.operators.dedup import dedup_events
from streamsight.operators.reports import ITEM_LABELS, URL_LABELS, leaderboard_report
from streamsight.plans import behavior, ingest, lateness, login, orders, traffic
from streamsight.session import scratch_path
from streamsight.sources import sinks, tables


def write_behavior_events(spark: SparkSession, base: str, out: str, quarantine: str, on_error: str = "drop") -> None:
    """Raw behavior lines as typed events to ``out``, malformed ones with their reason to ``quarantine``.

    With ``on_error='fail'`` the job stops at the first malformed line and writes no table."""
    lines = tables.behavior_lines(spark, base)
    sinks.write_table(ingest.ingest_behaviors(lines, on_error), out)
    sinks.write_table(ingest.behavior_rejects(lines), quarantine)


def write_requests(spark: SparkSession, base: str, out: str, quarantine: str, tz: str = "UTC", on_error: str = "drop") -> None:
    """Raw access lines as typed requests to ``out``, malformed ones with their reason to ``quarantine``."""
    lines = tables.access_log(spark, base)
    sinks.write_table(ingest.ingest_requests(lines, tz, on_error), out)
    sinks.write_table(ingest.access_rejects(lines, tz), quarantine)


def write_source_quality(spark: SparkSession, base: str, out: str) -> None:
    """Lines read, accepted and rejected per raw file or server."""
    sinks.write_table(ingest.raw_source_quality(spark, base), out)


def write_distinct_events(spark: SparkSession, base: str, table: str, out: str) -> None:
    """The ``table`` of events (``user_behavior``, ``login_events`` or ``order_events``) without redelivered ones."""
    sinks.write_table(dedup_events(tables.read_table(spark, base, table), "event_id"), out)


def write_item_leaderboards(spark: SparkSession, base: str, out: str, reports: str, size_s: int = 3600, slide_s: int = 300,
                            n: int = 3) -> None:
    """The most viewed items of the raw behavior lines: a ranking table by day, and a text block per window."""
    ranked = behavior.hot_items_from_lines(spark, base, size_s, slide_s, n)
    _write_leaderboards(ranked, out, reports, "item_id", ITEM_LABELS)


def write_url_leaderboards(spark: SparkSession, base: str, out: str, reports: str, size_s: int = 60, slide_s: int = 5,
                           n: int = 5) -> None:
    """The most requested URLs of the raw access lines: a ranking table by day, and a text block per window."""
    ranked = traffic.hot_urls_from_log(spark, base, size_s, slide_s, n)
    _write_leaderboards(ranked, out, reports, "url", URL_LABELS, traffic.URL_REPORT_LABEL_OFFSET_MS)


def _write_leaderboards(ranked: DataFrame, out: str, reports: str, key: str, labels: tuple[str, str], label_offset_ms: int = 0) -> None:
    ranked = ranked.persist()  # a few rows per window, while the lines behind them are many
    try:
        sinks.write_table(sinks.with_day(ranked, "window_end"), out, partition_by=["day"])
        sinks.write_reports(leaderboard_report(ranked, key, labels, label_offset_ms), reports)
    finally:
        ranked.unpersist()


def write_login_fail_bursts(spark: SparkSession, base: str, out: str, within_s: int = 2,
                            min_count: int = 2) -> None:
    """Burst alerts of users with ``min_count`` or more failures in one flush of ``within_s``."""
    sinks.write_table(login.login_fail_burst(spark, base, within_s, min_count), out)


def write_login_fail_pairs(spark: SparkSession, base: str, out: str, within_s: int = 2) -> None:
    """Alerts for adjacent failures less than ``within_s`` apart."""
    sinks.write_table(login.login_fail_consecutive(spark, base, within_s), out)


def write_order_outcomes(spark: SparkSession, base: str, paid_out: str, timeout_out: str,
                         within_s: int = orders.DEADLINE_S) -> None:
    """Successes to ``paid_out`` and timeouts to the side output ``timeout_out``."""
    outcomes = orders.order_payment_status(spark, base, within_s)
    sinks.write_split(outcomes, F.col("status") == orders.SUCCESS, paid_out, timeout_out)


def write_item_window_counts(spark: SparkSession, base: str, out: str) -> None:
    """Sliding-window view counts per item, partitioned by the UTC day of the window end."""
    counts = behavior.item_window_counts(spark, base)
    sinks.write_table(sinks.with_day(counts, "window_end"), out, partition_by=["day"])


def merge_late_view_corrections(spark: SparkSession, base: str, stored: str, out: str) -> None:
    """Add the views a stream dropped as late into stored window counts, written to ``out``."""
    current = spark.read.parquet(stored).select("window_start", "window_end", "item_id", "cnt")
    merged = lateness.merge_window_corrections(current, lateness.late_view_corrections(spark, base))
    sinks.write_table(sinks.with_day(merged, "window_end"), out, partition_by=["day"])


def write_hot_items(spark: SparkSession, base: str, out: str, size_s: int = 3600, slide_s: int = 300,
                    n: int = 3) -> None:
    """The sliding-window leaderboard, partitioned by the UTC day of the window end."""
    ranked = behavior.hot_items(spark, base, size_s, slide_s, n)
    sinks.write_table(sinks.with_day(ranked, "window_end"), out, partition_by=["day"])


def replace_leaderboard_days(events: DataFrame, out: str, days: Sequence[str], size_s: int = 3600, slide_s: int = 300,
                             n: int = 3) -> None:
    """Recompute the leaderboard windows that end on the UTC ``days`` (``YYYY-MM-DD``) from ``events``
    and replace just those day partitions of ``out``.

    Only events that can fall in those windows are used: the time ranges are a filter that a Parquet scan applies,
    so a backfill of one day reads about a day.  A window ending at midnight belongs to the day that then begins.
    """
    starts = [F.to_timestamp(F.lit(day)) for day in days]
    near = [(F.col("ts") >= start - F.expr(f"INTERVAL {size_s} SECONDS")) & (F.col("ts") < start + F.expr("INTERVAL 1 DAY")) for start in starts]
    ranked = behavior.hot_items_of(events.where(reduce(Column.__or__, near)), size_s, slide_s, n)
    dated = sinks.with_day(ranked, "window_end")
    sinks.write_table(dated.where(F.col("day").isin([dt.date.fromisoformat(day) for day in days])), out, partition_by=["day"])


def backfill_hot_items(spark: SparkSession, base: str, out: str, first_day: str, last_day: str,
                       size_s: int = 3600, slide_s: int = 300, n: int = 3) -> None:
    """Replace the leaderboard windows of the days ``first_day`` to ``last_day`` in ``out``, from the typed events."""
    first, last = (dt.date.fromisoformat(day) for day in (first_day, last_day))
    days = [str(first + dt.timedelta(days=k)) for k in range((last - first).days + 1)]
    replace_leaderboard_days(tables.user_behavior(spark, base), out, days, size_s, slide_s, n)


def hot_items_backfill(spark: SparkSession, base: str, days: Sequence[str] = ("2026-03-04", "2026-03-06")) -> DataFrame:
    """The leaderboard of the raw lines as it is stored after held-back lines arrived and ``days`` were replaced."""
    out = scratch_path(spark, "hot-items-table")
    lines = tables.behavior_lines(spark, base)
    sinks.write_table(sinks.with_day(behavior.hot_items_of(ingest.ingest_behaviors(lines)), "window_end"), out, partition_by=["day"])
    arrived = lines.unionByName(tables.read_table(spark, base, "behavior_lines_later"))
    replace_leaderboard_days(ingest.ingest_behaviors(arrived), out, days)
    return spark.read.parquet(out).select("window_end", "rnk", "item_id", "cnt")
