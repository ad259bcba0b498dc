"""Analyses of the behavior events (views ``pv``, carts, saves ``fav``, purchases ``buy``).

Behavior texts are matched exactly: ``PV`` or `` pv`` are not views.  Unless a
job says otherwise, repeated rows count each time.  Where a job treats rows
sharing an ``event_id`` as one event, it deduplicates first with a partial
(map-side) aggregation, so even a heavily redelivered event shuffles little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsight.functions.timefmt import floor_time, utc_day
from streamsight.operators.dedup import dedup_events
from streamsight.operators.reports import ITEM_LABELS, leaderboard_report
from streamsight.operators.windows import (
    in_smaller_shares,
    pane_counts,
    sliding_counts,
    top_n,
    top_n_sliding,
)
from streamsight.functions.timefmt import MICROS
from streamsight.sources import tables

BEHAVIORS = ("pv", "cart", "fav", "buy")


def views(behaviors: DataFrame, behavior: str = "behavior", value: str = "pv") -> DataFrame:
    """Rows whose behavior text equals ``value`` exactly."""
    return behaviors.where(F.col(behavior) == F.lit(value))


def count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# -- sliding-window rankings -------------------------------------------------

def item_window_counts_of(behaviors: DataFrame, size_s: int = 3600, slide_s: int = 300) -> DataFrame:
    """Views per item in every sliding window: ``window_start, window_end, item_id, cnt``."""
    return sliding_counts(views(behaviors), "item_id", "ts", size_s, slide_s)


def hot_items_of(behaviors: DataFrame, size_s: int = 3600, slide_s: int = 300, n: int = 3) -> DataFrame:
    """Top ``n`` items by views per sliding window: ``window_end, rnk, item_id, cnt``.

    Ties are broken by ``item_id`` ascending so the result is deterministic.
    """
    return top_n_sliding(views(behaviors), "item_id", "ts", size_s, slide_s, n)


def hot_items_per_category_of(behaviors: DataFrame, size_s: int = 3600, slide_s: int = 300,
                              n: int = 3) -> DataFrame:
    kept = views(behaviors).where(F.col("category_id").isNotNull())
    counts = sliding_counts(kept, ["category_id", "item_id"], "ts", size_s, slide_s)
    ranked = top_n(counts, ["window_end", "category_id"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "category_id", "rnk", "item_id", "cnt")


def hot_categories_of(behaviors: DataFrame, size_s: int = 3600, slide_s: int = 300, n: int = 5) -> DataFrame:
    kept = views(behaviors).where(F.col("category_id").isNotNull())
    return top_n_sliding(kept, "category_id", "ts", size_s, slide_s, n)


def trending_items_of(behaviors: DataFrame, size_s: int = 3600, slide_s: int = 300, n: int = 3) -> DataFrame:
    """Items whose window count grew most against the window one slide earlier.

    A window only grows if it ends with a pane that has views.  So there is one
    candidate per pane: its window's count, against which the pane that left
    the window is set off.
    """
    if size_s % slide_s:
        raise ValueError("slide must divide size")
    fan = size_s // slide_s
    along = Window.partitionBy("item_id").orderBy("_pane")
    left = F.coalesce(F.sum("cnt").over(along.rangeBetween(-fan, -fan)), F.lit(0))
    counted = in_smaller_shares(pane_counts(views(behaviors), "item_id", "ts", slide_s), "item_id").select(
        "item_id", "_pane", F.sum("cnt").over(along.rangeBetween(1 - fan, 0)).alias("cnt"), (F.col("cnt") - left).alias("increase"))
    grown = counted.where(F.col("increase") > 0).select(
        F.timestamp_micros((F.col("_pane") + 1) * F.lit(slide_s * MICROS)).alias("window_end"),
        "item_id", "cnt", (F.col("cnt") - F.col("increase")).alias("prev_cnt"), "increase")
    ranked = top_n(grown, "window_end",
                   [F.col("increase").desc(), F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", "rnk", "item_id", "cnt", "prev_cnt", "increase")


# -- calendar summaries -------------------------------------------------------

def item_hourly_counts_of(behaviors: DataFrame) -> DataFrame:
    kept = behaviors.where(F.col("behavior").isin(*BEHAVIORS))
    out = kept.groupBy(floor_time("ts", 3600).alias("hour_start"), "item_id").agg(
        *[count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS])
    return out


def daily_top_bought_items_of(behaviors: DataFrame, n: int = 10) -> DataFrame:
    buys = views(behaviors, value="buy")
    # Distinct buyers in two aggregation steps: (day, item, user) then (day, item).
    per_user = buys.groupBy(utc_day("ts").alias("day"), "item_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    per_item = per_user.groupBy("day", "item_id").agg(
        F.sum("c").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("buyers"))
    ranked = top_n(per_item, "day", [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("day", "rnk", "item_id", "cnt", "buyers")


def item_behavior_funnel_of(behaviors: DataFrame) -> DataFrame:
    events = dedup_events(behaviors.where(F.col("behavior").isin(*BEHAVIORS)), "event_id")
    # One row per (item, user) first, so viewers and buyers need no distinct aggregate.
    per_user = events.groupBy("item_id", "user_id").agg(
        *[count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS])
    out = per_user.groupBy("item_id").agg(
        *[F.sum(b).cast("bigint").alias(b) for b in BEHAVIORS],
        count_if(F.col("pv") > 0).alias("viewers"),
        count_if(F.col("buy") > 0).alias("buyers"),
    )
    return out.withColumn(
        "buy_per_view", F.when(F.col("pv") > 0, F.col("buy").cast("double") / F.col("pv")))


def hourly_behavior_summary_of(behaviors: DataFrame) -> DataFrame:
    hour = floor_time("ts", 3600).alias("hour_start")
    return behaviors.groupBy(hour).agg(
        *[count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS],
        count_if(~F.col("behavior").isin(*BEHAVIORS) | F.col("behavior").isNull()).alias("other"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("item_id").alias("items"),
    )


def daily_active_users_of(behaviors: DataFrame) -> DataFrame:
    per_user = behaviors.groupBy(utc_day("ts").alias("day"), "user_id").agg(
        F.max((F.col("behavior") == "pv").cast("int")).alias("viewed"),
        F.max((F.col("behavior") == "buy").cast("int")).alias("bought"),
    )
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        count_if(F.col("viewed") == 1).alias("viewers"),
        count_if(F.col("bought") == 1).alias("buyers"),
    )


def item_hourly_unique_visitors_of(behaviors: DataFrame) -> DataFrame:
    per_user = views(behaviors).groupBy(floor_time("ts", 3600).alias("hour_start"), "item_id", "user_id").agg(
        F.count(F.lit(1)).alias("c"))
    return per_user.groupBy("hour_start", "item_id").agg(
        F.sum("c").cast("bigint").alias("views"), F.count(F.lit(1)).alias("visitors"))


# -- approximate summaries ------------------------------------------------------

# Sketches of 2**14 registers: a relative standard error of 0.8%.  They start as a
# list of what was seen, so small groups are counted almost exactly in little memory.
SKETCH_LOG_SIZE = 14


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LOG_SIZE)).cast("double")


def approx_hourly_unique_users_of(behaviors: DataFrame) -> DataFrame:
    """Distinct users per hour, estimated by a sketch."""
    return behaviors.groupBy(floor_time("ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("row_count"),
        _distinct("user_id").alias("approx_users"),
    )


def approx_item_daily_visitors_of(behaviors: DataFrame) -> DataFrame:
    """Distinct viewers per item and day, estimated by a sketch."""
    return views(behaviors).groupBy(utc_day("ts").alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("views"),
        _distinct("user_id").alias("approx_visitors"),
    )


def heavy_hitters(df: DataFrame, period: str, key: str, support: float, count_name: str,
                  total_name: str) -> DataFrame:
    """Keys holding at least ``support`` of their period's rows, with their counts.

    Counts come from a partial (map-side) aggregation per (period, key); the
    period totals are one row per period and are joined back by broadcast,
    their size being bounded by the number of periods in the data.
    """
    counts = df.groupBy(period, key).agg(F.count(F.lit(1)).alias(count_name))
    totals = df.groupBy(period).agg(F.count(F.lit(1)).alias(total_name))
    joined = counts.join(F.broadcast(totals), period)
    return joined.where(F.col(count_name) >= F.lit(support) * F.col(total_name)).select(
        period, key, count_name, total_name)


def approx_hot_items_daily_of(behaviors: DataFrame, support: float = 0.005) -> DataFrame:
    daily = views(behaviors).select(utc_day("ts").alias("day"), "item_id")
    return heavy_hitters(daily, "day", "item_id", support, "approx_cnt", "day_views")


# -- query entry points: (spark, base location of the tables) -> DataFrame ---------

def hot_items(spark: SparkSession, base: str, size_s: int = 3600, slide_s: int = 300, n: int = 3) -> DataFrame:
    return hot_items_of(tables.user_behavior(spark, base), size_s, slide_s, n)


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    return leaderboard_report(hot_items(spark, base), "item_id", ITEM_LABELS)


def item_window_counts(spark: SparkSession, base: str) -> DataFrame:
    return item_window_counts_of(tables.user_behavior(spark, base))


def hot_items_per_category(spark: SparkSession, base: str) -> DataFrame:
    return hot_items_per_category_of(tables.user_behavior(spark, base))


def hot_categories(spark: SparkSession, base: str) -> DataFrame:
    return hot_categories_of(tables.user_behavior(spark, base))


def trending_items(spark: SparkSession, base: str) -> DataFrame:
    return trending_items_of(tables.user_behavior(spark, base))


def item_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    return item_hourly_counts_of(tables.user_behavior(spark, base))


def daily_top_bought_items(spark: SparkSession, base: str) -> DataFrame:
    return daily_top_bought_items_of(tables.user_behavior(spark, base))


def item_behavior_funnel(spark: SparkSession, base: str) -> DataFrame:
    return item_behavior_funnel_of(tables.user_behavior(spark, base))


def hourly_behavior_summary(spark: SparkSession, base: str) -> DataFrame:
    return hourly_behavior_summary_of(tables.user_behavior(spark, base))


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return daily_active_users_of(tables.user_behavior(spark, base))


def item_hourly_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return item_hourly_unique_visitors_of(tables.user_behavior(spark, base))


def approx_hourly_unique_users(spark: SparkSession, base: str) -> DataFrame:
    return approx_hourly_unique_users_of(tables.user_behavior(spark, base))


def approx_item_daily_visitors(spark: SparkSession, base: str) -> DataFrame:
    return approx_item_daily_visitors_of(tables.user_behavior(spark, base))


def approx_hot_items_daily(spark: SparkSession, base: str) -> DataFrame:
    return approx_hot_items_daily_of(tables.user_behavior(spark, base))


def user_behavior_dedup(spark: SparkSession, base: str) -> DataFrame:
    return dedup_events(tables.user_behavior(spark, base), "event_id")


def hot_items_from_lines(spark: SparkSession, base: str, size_s: int = 3600, slide_s: int = 300,
                         n: int = 3) -> DataFrame:
    """The item job end to end: raw lines, parsed with malformed lines dropped, ranked."""
    from streamsight.plans.ingest import ingest_behaviors

    behaviors = ingest_behaviors(tables.behavior_lines(spark, base), on_error="drop")
    return hot_items_of(behaviors, size_s, slide_s, n)


# -- the same results in SQL ----------------------------------------------------
# The same results stated as plain DuckDB SQL over tables registered under their
# names; the tests compare each job with its statement.  Times are rebuilt from
# epoch microseconds so they come out as UTC wall-clock times in any session.

ITEM_WINDOW_COUNTS_SQL = """
SELECT make_timestamp((pane + k) * 300000000 - 3600000000) AS window_start,
       make_timestamp((pane + k) * 300000000) AS window_end,
       item_id, count(*) AS cnt
FROM (SELECT item_id, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS pane
      FROM user_behavior WHERE behavior = 'pv') AS v,
     range(1, 13) AS r(k)
GROUP BY ALL
"""

HOT_ITEMS_SQL = """
WITH counts AS (
  SELECT make_timestamp((pane + k) * 300000000) AS window_end, item_id, count(*) AS cnt
  FROM (SELECT item_id, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS pane
        FROM user_behavior WHERE behavior = 'pv') AS v,
       range(1, 13) AS r(k)
  GROUP BY ALL),
ranked AS (
  SELECT window_end,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk,
         item_id, cnt
  FROM counts)
SELECT window_end, rnk, item_id, cnt FROM ranked WHERE rnk <= 3
"""

HOT_CATEGORIES_SQL = """
WITH counts AS (
  SELECT make_timestamp((pane + k) * 300000000) AS window_end, category_id, count(*) AS cnt
  FROM (SELECT category_id, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS pane
        FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL) AS v,
       range(1, 13) AS r(k)
  GROUP BY ALL),
ranked AS (
  SELECT window_end,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS INTEGER) AS rnk,
         category_id, cnt
  FROM counts)
SELECT window_end, rnk, category_id, cnt FROM ranked WHERE rnk <= 5
"""

HOT_ITEMS_PER_CATEGORY_SQL = """
WITH counts AS (
  SELECT make_timestamp((pane + k) * 300000000) AS window_end, category_id, item_id, count(*) AS cnt
  FROM (SELECT category_id, item_id, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS pane
        FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL) AS v,
       range(1, 13) AS r(k)
  GROUP BY ALL),
ranked AS (
  SELECT window_end, category_id,
         CAST(row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk,
         item_id, cnt
  FROM counts)
SELECT window_end, category_id, rnk, item_id, cnt FROM ranked WHERE rnk <= 3
"""

ITEM_HOURLY_COUNTS_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS hour_start, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY ALL
"""

DAILY_TOP_BOUGHT_ITEMS_SQL = """
WITH counts AS (
  SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, item_id,
         count(*) AS cnt, count(DISTINCT user_id) AS buyers
  FROM user_behavior WHERE behavior = 'buy' GROUP BY ALL),
ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk,
         item_id, cnt, buyers
  FROM counts)
SELECT * FROM ranked WHERE rnk <= 10
"""

ITEM_BEHAVIOR_FUNNEL_SQL = """
WITH events AS (SELECT DISTINCT * FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')),
counts AS (
  SELECT item_id,
         count(*) FILTER (WHERE behavior = 'pv') AS pv,
         count(*) FILTER (WHERE behavior = 'cart') AS cart,
         count(*) FILTER (WHERE behavior = 'fav') AS fav,
         count(*) FILTER (WHERE behavior = 'buy') AS buy,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
  FROM events GROUP BY item_id)
SELECT *, CASE WHEN pv > 0 THEN CAST(buy AS DOUBLE) / pv END AS buy_per_view FROM counts
"""

HOURLY_BEHAVIOR_SUMMARY_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS other,
       count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items
FROM user_behavior GROUP BY ALL
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM user_behavior GROUP BY ALL
"""

ITEM_HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS hour_start, item_id,
       count(*) AS views, count(DISTINCT user_id) AS visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

USER_BEHAVIOR_DEDUP_SQL = """
SELECT DISTINCT event_id, user_id, item_id, category_id, behavior, make_timestamp(epoch_us(ts)) AS ts
FROM user_behavior
"""
