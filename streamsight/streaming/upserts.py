"""Current-state tables kept up to date by streaming upserts.

A table is split into buckets by its key.  A micro-batch rewrites only the
buckets that its events fall in, as ``<path>/data/v=<batch id>/bucket=<bucket>``,
and then notes them in ``<path>/log``; the newest version of each bucket is the
table.  A micro-batch builds on versions below its own id, so one that is
replayed after a failure writes the same rows again, and a restart from the
stream's checkpoint goes on after the last committed batch.  Versions that no
reader and no replay needs any more are removed by the run that wrote them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.functions.timefmt import MICROS
from streamsight.plans.journeys import LATEST_COLUMNS, merge_latest
from streamsight.plans.orders import CREATE, DEADLINE_S, PAY
from streamsight.schemas import ORDER_EVENTS, USER_BEHAVIOR
from streamsight.session import scratch_path
from streamsight.streaming.runner import table_stream

BUCKETS = 64


class BucketedTable:
    """A table of which each bucket is stored in versions.  ``buckets`` must stay as it was when the table was begun."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets
        self._written: set[int] = set()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long, bucket int").json(f"{self.path}/log")
        except AnalysisException:  # nothing was committed yet
            return None

    def versions(self) -> list[int]:
        log = self._log()
        return [] if log is None else sorted(r.version for r in log.select("version").distinct().collect())

    def newest(self, below: int | None = None) -> dict[int, int]:
        """The newest version of every bucket, of those below ``below``."""
        log = self._log()
        if log is None:
            return {}
        known = log if below is None else log.where(F.col("version") < below)
        return {r.bucket: r.version for r in known.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def read(self, below: int | None = None, only: list[int] | None = None) -> DataFrame | None:
        """The table, or some of its buckets, as the batches below ``below`` left it; None if they hold nothing."""
        paths = [f"{self.path}/data/v={v}/bucket={b}" for b, v in sorted(self.newest(below).items()) if only is None or b in only]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, rows: DataFrame, version: int, touched: list[int]) -> None:
        """Store ``rows`` as the new content of the buckets ``touched``."""
        (rows.withColumn("bucket", self.bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.path}/data/v={version}"))
        self.spark.createDataFrame([(version, b) for b in touched], "version long, bucket int").coalesce(1).write.mode("append").json(f"{self.path}/log")
        self._written.add(version)
        needed = {version, *self.newest(below=version).values(), *self.newest().values()}
        for old in sorted(self._written - needed):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/data/v={old}")
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._written.remove(old)


def upsert_stream(events: DataFrame, table: BucketedTable, checkpoint: str,
                  merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> BucketedTable:
    """Run ``merge(current rows or None, new events)`` for the buckets that each micro-batch
    of ``events`` falls in, until the input is drained; returns the table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            touched = [r.bucket for r in batch.select(table.bucket().alias("bucket")).distinct().collect()]
            if touched:
                table.commit(merge(table.read(batch_id, touched), batch), batch_id, touched)
        finally:
            batch.unpersist()

    query = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply).trigger(availableNow=True).start()
    query.awaitTermination()
    return table


def _state_folders(spark: SparkSession, kind: str, state_path: str | None, checkpoint: str | None) -> tuple[str, str]:
    if bool(state_path) != bool(checkpoint):
        raise ValueError("give state_path and checkpoint together: a new checkpoint would start again over old state")
    root = scratch_path(spark, kind)
    return state_path or f"{root}/state", checkpoint or f"{root}/checkpoint"


# -- order state -----------------------------------------------------------------------

# Per-order state: first creation, all payments as (ts, event_id), ids of all events.
ORDER_STATE_COLUMNS = ["order_id", "created", "pays", "seen"]


def merge_order_state(state: DataFrame | None, new_events: DataFrame) -> DataFrame:
    """Fold new order events into the per-order state.

    The state keeps the first creation, every payment (so that a creation
    arriving late still finds its first later payment) and the ids of the
    order's events, so one that comes again, in any batch, changes nothing.
    """
    moment = F.struct("ts", "event_id")
    fresh = new_events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == CREATE, moment)).alias("created"),
        F.collect_set(F.when(F.col("event_type") == PAY, moment)).alias("pays"),
        F.collect_set("event_id").alias("seen"))
    if state is not None:
        fresh = state.select(*ORDER_STATE_COLUMNS).unionByName(fresh)
    return fresh.groupBy("order_id").agg(
        F.min("created").alias("created"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("pays")))).alias("pays"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("seen"))


def order_state_view(state: DataFrame, within_s: int = DEADLINE_S) -> DataFrame:
    """``order_id, created_ts, paid_ts, status, events`` from the per-order state."""
    after = F.filter("pays", lambda p: p > F.col("created"))
    first = F.lit(1)
    paid = F.when(F.col("created").isNotNull(), F.try_element_at(after, first)).otherwise(
        F.try_element_at(F.col("pays"), first))
    with_paid = state.select("order_id", F.col("created.ts").alias("created_ts"),
                             paid["ts"].alias("paid_ts"), F.size("seen").cast("bigint").alias("events"))
    gap = F.unix_micros("paid_ts") - F.unix_micros("created_ts")
    status = (F.when(F.col("created_ts").isNull(), F.lit("no_create"))
              .when(F.col("paid_ts").isNull(), F.lit("unpaid"))
              .when(gap < F.lit(within_s * MICROS), F.lit("paid"))
              .otherwise(F.lit("paid_late")))
    return with_paid.select("order_id", "created_ts", "paid_ts", status.alias("status"), "events")


def order_state_stream_run(spark: SparkSession, base: str, state_path: str | None = None,
                           checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> BucketedTable:
    """Fold the order events under ``base`` that are new since the last start into the state table."""
    state_path, checkpoint = _state_folders(spark, "order-state", state_path, checkpoint)
    events = table_stream(spark, base, "order_events", ORDER_EVENTS, max_files_per_trigger)
    return upsert_stream(events, BucketedTable(spark, state_path, ["order_id"]), checkpoint, merge_order_state)


def user_item_latest_stream_run(spark: SparkSession, base: str, state_path: str | None = None,
                                checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None) -> BucketedTable:
    """Fold new behavior events into the latest action per user and item."""
    state_path, checkpoint = _state_folders(spark, "user-item-latest", state_path, checkpoint)
    events = table_stream(spark, base, "user_behavior", USER_BEHAVIOR, max_files_per_trigger)

    def merge(state: DataFrame | None, batch: DataFrame) -> DataFrame:
        empty = spark.createDataFrame([], "user_id bigint, item_id bigint, last_behavior string, "
                                          "last_ts timestamp, last_event_id bigint, events bigint")
        return merge_latest(state if state is not None else empty, batch).select(*LATEST_COLUMNS)

    # Only counts are kept here, so redelivered events are told by the stream's own state.
    return upsert_stream(events.dropDuplicates(["event_id"]), BucketedTable(spark, state_path, ["user_id", "item_id"]), checkpoint, merge)


def order_state_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each order's creation, first payment after it, payment state and number of events."""
    return order_state_view(order_state_stream_run(spark, base).read())
