"""Late behavior events, and the window counts that a stream dropped because of them.

A stream that expects ascending times keeps its clock at the greatest event
time it has seen; an event older than that clock is late, and every window
that ended at or before the clock is already closed for it.  Arrival order is
``event_id`` order.  The clock before each event is a running maximum over
the whole table, computed as a split scan (``running_max_before``): ranges of
ids are scanned in parallel, each starting from a one-row-per-range summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsight.functions.timefmt import MICROS, seconds_between
from streamsight.operators.sequences import running_max_before
from streamsight.sources import tables


def with_stream_clock(behaviors: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Distinct events with ``max_seen_ts``, the greatest ``ts`` among events that arrived before."""
    cols = ["event_id", "ts"] + [c for c in (fields or []) if c not in ("event_id", "ts")]
    return running_max_before(behaviors.select(*cols), "ts", "max_seen_ts", "event_id")


def late_behavior_rows_of(behaviors: DataFrame) -> DataFrame:
    """Events older than the latest time seen before them: ``event_id, ts, max_seen_ts, lateness_seconds``."""
    seen = with_stream_clock(behaviors)
    late = seen.where(F.col("ts") < F.col("max_seen_ts"))
    return late.select("event_id", "ts", "max_seen_ts",
                       seconds_between("max_seen_ts", "ts").alias("lateness_seconds"))


def late_view_corrections_of(behaviors: DataFrame, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Views a stream left out of windows already closed when they arrived.

    A window is closed for all events after the first one at or past its end.
    The first ``event_id`` of every pane (``floor(ts / slide)``) therefore tells
    when windows closed: a table of one row per pane, which every task gets.
    Only late views fan out, each to just its closed windows.
    Columns: ``window_end, item_id, missed_cnt``.
    """
    if size_s % slide_s:
        raise ValueError("slide must divide size")
    fan = size_s // slide_s
    step = F.lit(slide_s * MICROS)
    placed = behaviors.withColumn("_p", F.floor(F.unix_micros("ts") / step).cast("bigint")).where(F.col("_p").isNotNull())
    firsts = placed.groupBy("_p").agg(F.min("event_id").alias("_first"))
    # Of the windows that hold pane p, the k-th to end closes with the first event in pane p + k or a later one.
    later = Window.orderBy(F.col("_p").desc())
    closing = F.array(*[F.min("_first").over(later.rangeBetween(Window.unboundedPreceding, -k)) for k in range(1, fan + 1)])
    closed = F.size(F.filter("_closing", lambda first: first < F.col("event_id")))
    late = (placed.where(F.col("behavior") == "pv").select("event_id", "item_id", "_p")
            .join(F.broadcast(firsts.select("_p", closing.alias("_closing"))), "_p")
            .where(F.get("_closing", F.lit(0)) < F.col("event_id")).dropDuplicates(["event_id"]))
    ends = late.select("item_id", F.explode(F.sequence(F.col("_p") + 1, F.col("_p") + closed)).alias("_e"))
    counts = ends.groupBy("_e", "item_id").agg(F.count(F.lit(1)).alias("missed_cnt"))
    return counts.select(F.timestamp_micros(F.col("_e") * step).alias("window_end"), "item_id", "missed_cnt")


def merge_window_corrections(stored: DataFrame, corrections: DataFrame, size_s: int = 3600) -> DataFrame:
    """Add ``missed_cnt`` into stored ``window_start, window_end, item_id, cnt`` rows.

    A full outer join on ``(window_end, item_id)``: windows only the
    corrections know about are added, the others have their counts raised.
    """
    joined = stored.join(corrections, ["window_end", "item_id"], "full_outer")
    start = F.coalesce(F.col("window_start"),
                       F.timestamp_micros(F.unix_micros("window_end") - F.lit(size_s * MICROS)))
    cnt = F.coalesce(F.col("cnt"), F.lit(0)) + F.coalesce(F.col("missed_cnt"), F.lit(0))
    return joined.select(start.alias("window_start"), "window_end", "item_id", cnt.cast("bigint").alias("cnt"))


# -- query entry points: (spark, base location of the tables) -> DataFrame ---------

def late_behavior_rows(spark: SparkSession, base: str) -> DataFrame:
    return late_behavior_rows_of(tables.user_behavior(spark, base))


def late_view_corrections(spark: SparkSession, base: str) -> DataFrame:
    return late_view_corrections_of(tables.user_behavior(spark, base))


# -- the same results in SQL ----------------------------------------------------
# The same results stated as plain DuckDB SQL over tables registered under their
# names; the tests compare each job with its statement.

LATE_BEHAVIOR_ROWS_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts FROM user_behavior),
s AS (SELECT *, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM e)
SELECT event_id, make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(m)) AS max_seen_ts,
       CAST((epoch_us(m) - epoch_us(ts)) // 1000000 AS BIGINT) AS lateness_seconds
FROM s WHERE ts < m
"""

LATE_VIEW_CORRECTIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_behavior),
s AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM e),
v AS (SELECT item_id, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS pane, m FROM s WHERE behavior = 'pv')
SELECT make_timestamp((pane + k) * 300000000) AS window_end, item_id, count(*) AS missed_cnt
FROM v, range(1, 13) AS r(k)
WHERE m IS NOT NULL AND (pane + k) * 300000000 <= m
GROUP BY ALL
"""
