"""Jobs writing tables: the written rows equal the analyses they write."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamsight.plans import behavior, ingest, lateness, orders, outputs
from streamsight.schemas import RAW_LINES
from streamsight.sources import sinks
from tests.helpers import assert_same_rows


def test_order_outcomes_split(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paid, late = os.path.join(work, "paid"), os.path.join(work, "timeouts")
    outputs.write_order_outcomes(spark, small_dir, paid, late)
    written = {"success": spark.read.parquet(paid), "timeout": spark.read.parquet(late)}
    outcomes = orders.order_payment_status(spark, small_dir)
    for status, rows in written.items():
        assert_same_rows(rows.toPandas(), outcomes.where(F.col("status") == status).toPandas(), outcomes.columns)


def _lines(spark, folder, name, values):
    """Made-up raw lines as the table ``name``."""
    spark.createDataFrame([(i, "made up", v) for i, v in enumerate(values)], RAW_LINES).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_behavior_lines_become_a_table_a_quarantine_and_leaderboards(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _lines(spark, work, "behavior_lines", ["1,5,2,pv,1772409600", "user,item", None, "2,5,2,pv,1772409601", "1,6,2,pv,1772409600", "1,7,2,buy,1772409600", "1,x,2,pv,0"])
    outputs.write_behavior_events(spark, work, f"{work}/events", f"{work}/rejects")
    assert sorted(r.line_id for r in spark.read.parquet(f"{work}/events").collect()) == [0, 3, 4, 5]
    assert {r.line_id: r.reason for r in spark.read.parquet(f"{work}/rejects").collect()} == {1: "too_few_fields", 2: "null_value", 6: "bad_number"}
    outputs.write_item_leaderboards(spark, work, f"{work}/top", f"{work}/reports")
    assert {(r.rnk, r.item_id, r.cnt) for r in spark.read.parquet(f"{work}/top").collect()} == {(1, 5, 2), (2, 6, 1)}
    files = sorted(f for f in os.listdir(f"{work}/reports") if f.endswith(".txt"))
    text = "".join(open(f"{work}/reports/{f}", encoding="utf-8", newline="").read() for f in files)
    rule = "=" * 36
    assert text.startswith(f"{rule}\n时间: 2026-03-02 00:05:00.0\nNo1:  商品 ID=5  浏览量=2\nNo2:  商品 ID=6  浏览量=1\n{rule}\n\n{rule}\n时间: 2026-03-02 00:10:00.0\n")
    assert text.count("No1") == 12 and text.endswith(f"{rule}\n\n")


def test_access_lines_become_a_table_and_leaderboards(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    line = "10.0.0.1 - u 2/3/2026:{} +0000 GET {}"
    _lines(spark, work, "access_log", [line.format("0:0:1", "/a"), line.format("00:00:02", "/a"), line.format("0:0:2", "/b"), line.format("0:61:2", "/b"), "none"])
    outputs.write_requests(spark, work, f"{work}/requests", f"{work}/rejects")
    assert sorted((r.line_id, r.url) for r in spark.read.parquet(f"{work}/requests").collect()) == [(0, "/a"), (1, "/a"), (2, "/b")]
    assert {r.line_id: r.reason for r in spark.read.parquet(f"{work}/rejects").collect()} == {3: "bad_time", 4: "too_few_fields"}
    outputs.write_url_leaderboards(spark, work, f"{work}/top", f"{work}/reports")
    assert {(r.rnk, r.url, r.cnt) for r in spark.read.parquet(f"{work}/top").collect()} == {(1, "/a", 2), (2, "/b", 1)}
    # The label is the window's end, ten seconds of disorder later, less a millisecond.
    first = min(r.value for r in spark.read.text(f"{work}/reports").where("value LIKE '时间%'").collect())
    assert first == "时间: 2026-03-02 00:00:14.999"


def test_ingest_stops_at_a_malformed_line_if_asked(spark):
    lines = spark.createDataFrame([(1, "made up", "1,5,2,pv,1772409600"), (2, "made up", "user,item")], RAW_LINES)
    assert ingest.ingest_behaviors(lines.where("line_id = 1"), "fail").count() == 1
    with pytest.raises(Exception, match="line 2 is malformed: too_few_fields"):
        ingest.ingest_behaviors(lines, "fail").collect()


def test_redelivered_events_and_source_quality_are_written(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("user_behavior", "login_events", "order_events"):
        outputs.write_distinct_events(spark, odd_dir, name, f"{work}/{name}")
        events = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        assert spark.read.parquet(f"{work}/{name}").count() == events.select("event_id").distinct().count() < events.count()
    outputs.write_source_quality(spark, odd_dir, f"{work}/quality")
    lines = sum(spark.read.parquet(f"{odd_dir}/{name}.parquet").count() for name in ("behavior_lines", "access_log"))
    assert spark.read.parquet(f"{work}/quality").agg(F.sum(F.col("accepted") + F.col("rejected"))).first()[0] == lines


def _windows(ts_s, size_s=3600, slide_s=300):
    pane = ts_s // slide_s
    return [(pane + k) * slide_s for k in range(1, size_s // slide_s + 1)]


def test_corrections_merge_into_stream_counts(spark):
    """A time-ordered stream's counts plus the corrections equal the counts over
    distinct events, checked against a direct simulation of the stream."""
    t0 = 1_772_409_600  # 2026-03-02 00:00:00 UTC
    # Made-up events (event_id, item, behavior, seconds after t0), in arrival order,
    # with late views, a repeat and a late non-view.
    rows = [(1, 7, "pv", 0), (2, 7, "pv", 4000), (3, 8, "pv", 100), (3, 8, "pv", 100),
            (4, 7, "cart", 9000), (5, 7, "pv", 3700), (6, 8, "pv", 8990), (7, 9, "PV", 50)]
    seen, clock, stream, full = set(), None, {}, {}
    for eid, item, beh, t in rows:
        if eid in seen:
            continue
        seen.add(eid)
        ts = t0 + t
        if beh == "pv":
            for end in _windows(ts):
                full[(end, item)] = full.get((end, item), 0) + 1
                if clock is None or end > clock:
                    stream[(end, item)] = stream.get((end, item), 0) + 1
        clock = ts if clock is None else max(clock, ts)
    import datetime as dt
    utc = dt.timezone.utc

    def stamp(sec):
        return dt.datetime.fromtimestamp(sec, utc).replace(tzinfo=None)

    events = spark.createDataFrame(
        [(e, 1, i, 1, b, stamp(t0 + t)) for e, i, b, t in rows],
        "event_id bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp")
    stored_rows = [(stamp(end - 3600), stamp(end), item, c) for (end, item), c in stream.items()]
    stored = spark.createDataFrame(stored_rows, "window_start timestamp, window_end timestamp, item_id bigint, cnt bigint")
    merged = lateness.merge_window_corrections(stored, lateness.late_view_corrections_of(events))
    got = {(int(r.window_end.replace(tzinfo=utc).timestamp()), r.item_id): r.cnt for r in merged.collect()}
    assert got == full


def test_backfill_replaces_only_the_chosen_days(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(work, "hot_items")
    outputs.write_hot_items(spark, small_dir, out)
    full = spark.read.parquet(out).toPandas()
    outputs.backfill_hot_items(spark, small_dir, out, "2026-03-04", "2026-03-05")
    again = spark.read.parquet(out).toPandas()
    columns = ["window_end", "rnk", "item_id", "cnt"]
    assert len(again) == len(full)
    assert_same_rows(again, full, columns)


def test_backfill_changes_chosen_days_and_no_others(spark):
    """Made-up views: the first three are stored, then two of another item arrive, on a chosen day and on another."""
    events = spark.createDataFrame([(1, 0, 1), (1, 90_000, 1), (1, 180_000, 1), (2, 86_300, 2), (2, 180_000, 2)], "item_id bigint, second bigint, part int").select(
        "item_id", F.lit("pv").alias("behavior"), F.timestamp_seconds(F.lit(1_772_409_600) + F.col("second")).alias("ts"), "part")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/hot_items"
    sinks.write_table(sinks.with_day(behavior.hot_items_of(events.where("part = 1")), "window_end"), out, partition_by=["day"])
    for _ in range(2):  # a repeated backfill changes nothing
        outputs.replace_leaderboard_days(events, out, ["2026-03-03"])
        got = {(str(r.day), r.item_id, r["count"]) for r in spark.read.parquet(out).groupBy("day", "item_id").count().collect()}
        # Of the view at 23:58:20, windows that end at midnight and later belong to the chosen day.
        assert got == {("2026-03-02", 1, 12), ("2026-03-03", 1, 12), ("2026-03-03", 2, 12), ("2026-03-04", 1, 12)}
