"""Streaming jobs over a table that arrives in one micro-batch give exactly the
rows of their batch counterparts; restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamsight.plans import behavior, ingest, login, orders
from streamsight.schemas import LOGIN_EVENTS, ORDER_EVENTS, RAW_LINES
from streamsight.streaming import jobs
from tests.helpers import assert_same_rows, spark_rows


def test_ingest_restart_has_no_loss_or_repeats(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folders = {k: os.path.join(work, k) for k in ("table", "quarantine", "checkpoint")}
    first = jobs.behavior_ingest_stream_run(spark, small_dir, folders["table"], folders["quarantine"],
                                            folders["checkpoint"])
    # A second start from the same checkpoint finds nothing new to read.
    jobs.behavior_ingest_stream_run(spark, small_dir, folders["table"], folders["quarantine"],
                                    folders["checkpoint"])
    accepted = first.read(spark, "main")
    rejected = first.read(spark, "quarantine")
    lines = spark.read.parquet(os.path.join(small_dir, "behavior_lines.parquet"))
    assert accepted.count() + rejected.count() == lines.count()
    assert_same_rows(spark_rows(accepted), spark_rows(ingest.ingest_behavior_lines(spark, small_dir)),
                     ingest.BEHAVIOR_COLUMNS)


def test_hot_items_stream_reports_late_rows(spark, odd_dir):
    run = jobs.hot_items_stream_run(spark, odd_dir)
    assert run.dropped_late_rows == 0  # nothing is late within one arrival
    report = run.read(spark, "report")
    assert report.count() == run.read(spark).select("window_end").distinct().count()


def test_publish_keeps_every_line(spark, odd_dir):
    published = jobs.behavior_topic_publish(spark, odd_dir)
    lines = spark.read.parquet(os.path.join(odd_dir, "behavior_lines.parquet")).where("value IS NOT NULL")
    assert_same_rows(spark_rows(published), spark_rows(lines.select("line_id", "value")), ["line_id", "value"])


def _arrivals(spark, folder, rows, mode="append"):
    """Made-up sign-in failures of one account as one more file of the table: ``(event_id, second)``."""
    start = dt.datetime(2026, 3, 2)
    events = [(i, 7, "10.0.0.1", "fail", start + dt.timedelta(seconds=s)) for i, s in rows]
    spark.createDataFrame(events, LOGIN_EVENTS).coalesce(1).write.mode(mode).parquet(os.path.join(folder, "login_events.parquet"))


def test_sign_in_streams_match_in_time_order_over_restarts(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = f"file://{work}"
    _arrivals(spark, work, [(1, 100)])
    jobs.login_fail_consecutive_stream_run(spark, base, close=False, folder=f"{work}/pairs")
    jobs.login_fail_burst_stream_run(spark, base, close=False, folder=f"{work}/bursts")
    _arrivals(spark, work, [(2, 40), (3, 101), (4, 200)])
    second = jobs.login_fail_consecutive_stream_run(spark, base, folder=f"{work}/pairs")
    assert second.dropped_late_rows == 1  # the failure at 40 s
    pairs = second.read(spark)
    bursts = jobs.login_fail_burst_stream_run(spark, base, folder=f"{work}/bursts").read(spark)
    assert [(r.first_event_id, r.second_event_id) for r in pairs.collect()] == [(1, 3)]
    assert [r.fail_count for r in bursts.collect()] == [2]


@pytest.mark.parametrize("slice_s", [1, 3, 60])
def test_sign_in_alerts_do_not_depend_on_time_slices(spark, slice_s):
    """Made-up attempts of one busy account, many of them around the edges of slices."""
    start = dt.datetime(2026, 3, 2)
    gaps = [0, 900, 1100, 0, 2000, 1999, 2001, 100, 4000, 500, 500, 500, 500, 500, 500, 500, 7000, 1000, 1000, 1000, 1000, 58_000, 1500, 1500, 1500]
    rows, ms = [], 0
    for i, gap in enumerate(gaps * 3):
        ms += gap
        rows.append((i, 7 + (i % 11 == 0), f"10.0.0.{i}", "success" if i % 7 == 6 else "fail", start + dt.timedelta(milliseconds=ms)))
    events = spark.createDataFrame(rows, LOGIN_EVENTS)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events.coalesce(1).write.parquet(f"{work}/login_events.parquet")
    for job, batch in ((jobs.login_fail_burst_stream_run, login.login_fail_burst), (jobs.login_fail_consecutive_stream_run, login.login_fail_consecutive)):
        expected = batch(spark, work)
        assert expected.count() > 5
        assert_same_rows(spark_rows(job(spark, f"file://{work}", slice_s=slice_s).read(spark)), spark_rows(expected), expected.columns)


def test_a_job_with_an_interval_goes_on_and_takes_new_files(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _arrivals(spark, work, [(1, 100), (2, 101)])
    run = jobs.login_fail_consecutive_stream_run(spark, f"file://{work}", folder=f"{work}/pairs", every="1 second")
    try:
        run.query.processAllAvailable()
        _arrivals(spark, work, [(3, 300), (4, 301), (5, 500)])
        run.query.processAllAvailable()
        assert run.query.isActive
    finally:
        run.query.stop()
    # The pair at 300 s waits until the watermark, which moves with the next micro-batch, has passed it.
    done = jobs.login_fail_consecutive_stream_run(spark, f"file://{work}", folder=f"{work}/pairs").read(spark)
    assert sorted((r.first_event_id, r.second_event_id) for r in done.collect()) == [(1, 2), (3, 4)]


def test_leaderboard_stream_restarts_without_loss_or_repeats(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = spark.read.parquet(os.path.join(small_dir, "user_behavior.parquet"))
    half = events.approxQuantile("event_id", [0.5], 0.01)[0]
    table = os.path.join(work, "user_behavior.parquet")
    ordered = events.dropDuplicates(["event_id"]).withColumn("late", F.col("ts") < F.max("ts").over(Window.orderBy("event_id")))
    in_time = ordered.where("not late").drop("late").persist()
    in_time.where(F.col("event_id") <= half).coalesce(1).write.parquet(table)
    jobs.hot_items_stream_run(spark, f"file://{work}", close=False, folder=f"{work}/run")
    in_time.where(F.col("event_id") > half).coalesce(1).write.mode("append").parquet(table)
    streamed = jobs.hot_items_stream_run(spark, f"file://{work}", folder=f"{work}/run").read(spark)
    expected = behavior.hot_items_of(in_time)
    assert_same_rows(spark_rows(streamed), spark_rows(expected), list(expected.columns))


def test_ingest_refuses_a_new_checkpoint_for_an_old_table(spark, small_dir):
    with pytest.raises(ValueError):
        jobs.behavior_ingest_stream_run(spark, small_dir, table="/tmp/never-written")
    with pytest.raises(ValueError):
        jobs.behavior_ingest_stream_run(spark, small_dir, starting="sometime")


#: Made-up life of some orders: order, event type, second.  Order 5 is paid in the second of its creation, 6 at the deadline.
ORDER_LIVES = [(1, "create", 0), (2, "create", 10), (1, "pay", 300), (3, "create", 310), (3, "create", 320), (2, "pay", 909), (4, "create", 950), (5, "create", 960),
               (5, "pay", 960), (3, "pay", 1215), (6, "create", 1300), (4, "cancel", 1400), (7, "pay", 1500), (6, "pay", 2200), (8, "create", 2300)]


@pytest.mark.parametrize("cuts", [(4,), (6, 9), (11,)])
def test_every_order_creation_has_one_outcome_over_restarts(spark, cuts):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start = dt.datetime(2026, 3, 2)
    rows = [(i, order, kind, start + dt.timedelta(seconds=s)) for i, (order, kind, s) in enumerate(ORDER_LIVES, 1)]
    for first, last in zip((0, *cuts), (*cuts, len(rows))):
        spark.createDataFrame(rows[first:last], ORDER_EVENTS).coalesce(1).write.mode("append").parquet(f"{work}/order_events.parquet")
        run = jobs.order_status_stream_run(spark, f"file://{work}", close=last == len(rows), folder=f"{work}/run", slots=3)
    assert run.read(spark, "main").where("status != 'success'").count() == run.read(spark, "timeouts").where("status != 'timeout'").count() == 0
    got = run.read(spark, "main").unionByName(run.read(spark, "timeouts"))
    expected = orders.payment_outcomes_of(spark.createDataFrame(rows, ORDER_EVENTS)).drop("paid_ts")
    assert_same_rows(spark_rows(got), spark_rows(expected), expected.columns)


def _views(item: int, second: int, n: int) -> list[str]:
    return [f"7,{item}, 3,pv,{1772409600 + second}\r"] * n


def test_topic_leaderboard_counts_only_what_arrives_after_the_first_start(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def publish(lines):
        spark.createDataFrame([(i, "made up", v) for i, v in enumerate(lines)], RAW_LINES).coalesce(1).write.mode("append").parquet(f"{work}/topic")

    publish(_views(1, 0, 9))
    jobs.hot_items_topic_stream_run(spark, f"{work}/topic", close=False, folder=f"{work}/run")
    publish(_views(2, 10, 2) + ["no line", None])
    jobs.hot_items_topic_stream_run(spark, f"{work}/topic", close=False, folder=f"{work}/run")
    publish(_views(2, 20, 1))
    got = jobs.hot_items_topic_stream_run(spark, f"{work}/topic", folder=f"{work}/run").read(spark)
    assert {(r.item_id, r.cnt) for r in got.collect()} == {(2, 3)} and got.count() == 12


def test_text_files_are_loaded_once_each(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{work}/files")
    for number, lines in enumerate([_views(1, 0, 2) + ["user,item", ""], _views(2, 5, 1), []], 1):
        if lines:
            with open(f"{work}/files/{number}.csv", "w", newline="") as out:
                out.write("\n".join(lines) + "\n")
        run = jobs.behavior_files_load_run(spark, f"{work}/files", f"{work}/job")
    assert sorted((r.load_no, r.item_id) for r in run.read(spark).collect()) == [(1, 1), (1, 1), (2, 2)]
    assert [r.reason for r in run.read(spark, "quarantine").collect()] == ["too_few_fields"] * 2


@pytest.mark.parametrize("job", [jobs.login_fail_consecutive_stream_run, jobs.login_fail_burst_stream_run], ids=["pairs", "bursts"])
def test_accounts_share_the_states_of_sign_in_streams(spark, job):
    """Made-up failures of 60 accounts; a state for each would take most of the time."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start = dt.datetime(2026, 3, 2)
    spark.createDataFrame([(i, i % 60, None, "fail", start + dt.timedelta(seconds=i // 60)) for i in range(120)], LOGIN_EVENTS).coalesce(1).write.parquet(f"{work}/login_events.parquet")
    run = job(spark, f"file://{work}", slots=3)
    held = [op["numRowsTotal"] for p in run.progress for op in p["stateOperators"] if "WithState" in op["operatorName"]]
    assert 0 < max(held) <= 3
    assert run.read(spark).count() == 60
