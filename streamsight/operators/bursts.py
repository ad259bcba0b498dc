"""Burst detection: failures grouped by the flush that a timer would make.

Every failure ``f`` schedules a flush at ``f.ts + within``; a flush at time T
takes the key's unflushed failures with ``ts <= T``.  Each failure therefore
lands in the flush of the earliest failure at most ``within`` before it:

    flush(e) = min{ f.ts : same key, e.ts - within <= f.ts <= e.ts } + within

which is a range-frame minimum, computed per ``(key, time bucket)`` with the
last ``within`` seconds of the previous bucket copied in, so a hot key is split
by time.  Failures sharing a flush form a group; groups of ``min_count`` or
more raise one alert carrying their first failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamsight.functions.timefmt import MICROS, epoch_micros
from streamsight.operators.sequences import with_lookbehind


def burst_groups(failures: DataFrame, keys: str | Sequence[str], fields: Sequence[str],
                 ts: str = "ts", tie: str = "event_id", within_s: int = 2, min_count: int = 2,
                 bucket_s: int = 3600, distinct_of: str | None = None) -> DataFrame:
    """One row per burst of at least ``min_count`` distinct events.

    Columns: ``keys``, ``flush_ts``, ``first`` (struct of ``ts, tie, fields`` of
    the group's first event by ``(ts, tie)``), ``fail_count`` and, when
    ``distinct_of`` is given, ``distinct_count`` of that column in the group.
    Rows sharing ``tie`` count once.
    """
    ks = [keys] if isinstance(keys, str) else list(keys)
    tagged = with_lookbehind(failures.withColumn("_us", epoch_micros(ts)), ts, within_s, bucket_s)
    w = (Window.partitionBy(*ks, "_b").orderBy("_us")
         .rangeBetween(-within_s * MICROS, 0))
    flushed = (tagged.withColumn("_flush", F.min("_us").over(w) + F.lit(within_s * MICROS))
               .where(~F.col("_copy")))
    first = F.struct(*[F.col(c) for c in [ts, tie] + [c for c in fields if c not in (ts, tie)]])
    # Level 1 collapses redelivered copies (same tie) before anything is counted.
    per_event = flushed.groupBy(*ks, "_flush", tie).agg(
        F.min(first).alias("_first"),
        *([F.first(distinct_of).alias("_d")] if distinct_of else []))
    groups = per_event.groupBy(*ks, "_flush").agg(
        F.count(F.lit(1)).alias("fail_count"),
        F.min("_first").alias("first"),
        *([F.countDistinct("_d").alias("distinct_count")] if distinct_of else []))
    return (groups.where(F.col("fail_count") >= min_count)
            .withColumn("flush_ts", F.timestamp_micros(F.col("_flush"))).drop("_flush"))
