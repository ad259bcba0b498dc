"""Streaming upserts: fed in several micro-batches in shuffled arrival order, the
state table ends equal to the batch computation over the whole input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamsight.plans import journeys, orders
from streamsight.streaming import upserts
from tests.helpers import assert_same_rows, spark_rows


def _split_into_files(spark, src_dir, name, parts, work):
    """Copy a table as ``parts`` files with rows dealt out at random, so that
    each micro-batch holds events from all over the timeline."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    df.repartition(parts, F.rand(7)).write.parquet(os.path.join(work, f"{name}.parquet"))


def test_order_state_stream_matches_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(spark, odd_dir, "order_events", 4, work)
    table = upserts.order_state_stream_run(spark, work, max_files_per_trigger=1)
    assert len(table.versions()) == 4
    got = upserts.order_state_view(table.read())
    expected = orders.order_state_upsert(spark, odd_dir)
    assert_same_rows(spark_rows(got), spark_rows(expected), list(expected.columns))


def test_user_item_latest_stream_matches_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(spark, small_dir, "user_behavior", 3, work)
    table = upserts.user_item_latest_stream_run(spark, work, max_files_per_trigger=1)
    expected = journeys.user_item_latest(spark, small_dir)
    assert_same_rows(spark_rows(table.read()), spark_rows(expected), list(expected.columns))


def _state(table):
    return spark_rows(upserts.order_state_view(table.read()))


def test_order_state_survives_replay_restart_and_redelivery(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_into_files(spark, odd_dir, "order_events", 3, work)
    places = f"file://{work}/state", f"file://{work}/checkpoint"
    table = upserts.order_state_stream_run(spark, work, *places, max_files_per_trigger=1)
    before, columns = _state(table), upserts.order_state_view(table.read()).columns
    last = table.versions()[-1]
    # Without its commit the last micro-batch counts as unfinished and is run again by the next start.
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{work}/checkpoint/commits/{name}"):
            os.remove(f"{work}/checkpoint/commits/{name}")
    again = upserts.order_state_stream_run(spark, work, *places)
    assert again.versions()[-1] == last
    assert_same_rows(_state(again), before, columns)
    # A file with events that were all delivered before changes nothing either.
    events = spark.read.parquet(f"{work}/order_events.parquet")
    events.where("event_id % 3 = 0").coalesce(1).write.mode("append").parquet(f"{work}/order_events.parquet")
    more = upserts.order_state_stream_run(spark, work, *places)
    assert more.versions()[-1] == last + 1
    assert_same_rows(_state(more), before, columns)
    assert_same_rows(before, spark_rows(orders.order_state_upsert(spark, odd_dir)), columns)


def test_only_touched_buckets_are_rewritten_and_old_versions_go(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = upserts.BucketedTable(spark, work, ["k"], 4)
    rows = spark.range(40).select(F.col("id").alias("k"), F.lit(0).alias("v"))
    table.commit(rows, 0, [0, 1, 2, 3])
    one = rows.where(table.bucket() == 1)
    for version in (1, 2, 3):
        table.commit(one.withColumn("v", F.lit(version)), version, [1])
    assert table.newest() == {0: 0, 1: 3, 2: 0, 3: 0}
    assert sorted(os.listdir(f"{work}/data")) == ["v=0", "v=2", "v=3"]  # 2 serves a replay of 3
    assert table.read().where("v = 3").count() == one.count() and table.read().count() == 40
    assert table.read(below=3).where("v = 2").count() == one.count()


def test_state_and_checkpoint_belong_together(spark, small_dir):
    with pytest.raises(ValueError):
        upserts.order_state_stream_run(spark, small_dir, state_path="/tmp/never-written")
