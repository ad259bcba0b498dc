"""Sessions: a key's events cut wherever more than a given time passes without one.

Time is cut into slots as long as the gap, so two events of one slot always
belong to one session.  Events are therefore counted per slot first; sessions
are then found on one row per key and slot, however many events a busy key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamsight.functions.timefmt import MICROS
from streamsight.operators.sequences import time_bucket_col


def sessions(events: DataFrame, key: str, item: str, counts: dict[str, Column], gap_s: int,
             ts: str = "ts", tie: str = "event_id") -> DataFrame:
    """One row per session of ``key``, a new one starting more than ``gap_s`` after the last event.

    Columns: ``key, start, end, events, items`` (distinct non-null ``item``) and per entry of
    ``counts`` the number of events that meet its condition.  Rows that share ``tie`` are
    copies of one event and count once; rows with a null ``key`` are left out.
    """
    slotted = events.where(F.col(key).isNotNull()).withColumn("_slot", time_bucket_col(ts, gap_s))

    spans = slotted.groupBy(key, "_slot").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    along = Window.partitionBy(key).orderBy("_slot")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(along))
    opened = spans.withColumn("_open", F.when(gap.isNull() | (gap > F.lit(gap_s * MICROS)), F.col("_first")))
    starts = opened.select(key, "_slot", F.last("_open", ignorenulls=True).over(along).alias("start"))

    # Copies end up side by side in one sort by key and slot, which the join then uses as it is.
    flags = [F.coalesce(met, F.lit(False)).cast("int").alias(name) for name, met in counts.items()]
    event = F.struct(tie, ts, *counts)
    before = F.lag(event).over(Window.partitionBy(key, "_slot", item).orderBy(tie, ts, *counts))
    flagged = slotted.select(key, "_slot", item, tie, ts, *flags).repartition(key, "_slot").withColumn("_copy", before.eqNullSafe(event))
    distinct = flagged.where(~F.col("_copy")).select(key, "_slot", item, F.col(ts).alias("end"), F.lit(1).alias("events"), *counts)
    totals = [F.max("end").alias("end"), *[F.sum(c).cast("bigint").alias(c) for c in ("events", *counts)]]
    placed = distinct.join(starts, [key, "_slot"]).groupBy(key, "start", item).agg(*totals)
    return placed.groupBy(key, "start").agg(*totals, F.count(item).alias("items"))
