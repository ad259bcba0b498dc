"""Per-user journeys through the behavior events: sessions, carts left behind,
views that led to a purchase, and each user's latest action per item.

All of them follow one user's (or one user-and-item pair's) events in
``(ts, event_id)`` order.  They use the split ordered scans of
``operators.sequences``, so a crawler user with a large share of all rows is
cut by time into many tasks instead of landing in one.  Rows sharing an
``event_id`` are one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsight.functions.timefmt import MICROS
from streamsight.operators.dedup import dedup_events
from streamsight.operators.sequences import carry, neighbours
from streamsight.operators.sessions import sessions
from streamsight.sources import tables

SESSION_GAP_S = 1800
CART_HORIZON_S = 24 * 3600
CONVERSION_HORIZON_S = 3600


def _gap_us(later, earlier):
    return F.unix_micros(later) - F.unix_micros(earlier)


def user_sessions_of(behaviors: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """One row per session, a session ending where more than ``gap_s`` passes without an event.

    Columns: ``user_id, session_start, session_end, events, views, buys, items``.
    """
    kinds = {"views": F.col("behavior") == "pv", "buys": F.col("behavior") == "buy"}
    found = sessions(behaviors, "user_id", "item_id", kinds, gap_s)
    return found.select("user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                        "events", "views", "buys", "items")


def with_next_purchase(behaviors: DataFrame, start: str, bucket_s: int = 3600) -> DataFrame:
    """Rows with behavior ``start``, each with ``next_buy_ts``: the time of the first
    purchase of the same user and item strictly after it in ``(ts, event_id)`` order."""
    kept = behaviors.where(F.col("behavior").isin(start, "buy")).select(
        "event_id", "user_id", "item_id", "behavior", "ts")
    scanned = carry(kept, ["user_id", "item_id"], F.when(F.col("behavior") == "buy", F.col("ts")),
                    "next_buy_ts", "ts", "event_id", bucket_s=bucket_s, backward=True,
                    include_current=False)
    return scanned.where(F.col("behavior") == start)


def cart_abandonment_of(behaviors: DataFrame, horizon_s: int = CART_HORIZON_S) -> DataFrame:
    """Carts with no purchase of the same item by the same user less than ``horizon_s`` later.

    Columns: ``event_id, user_id, item_id, cart_ts``.
    """
    carts = with_next_purchase(behaviors, "cart")
    answered = F.col("next_buy_ts").isNotNull() & (
        _gap_us(F.col("next_buy_ts"), F.col("ts")) < F.lit(horizon_s * MICROS))
    return carts.where(~answered).select("event_id", "user_id", "item_id", F.col("ts").alias("cart_ts"))


def view_to_buy_conversion_of(behaviors: DataFrame, horizon_s: int = CONVERSION_HORIZON_S) -> DataFrame:
    """Per item: views, views followed by a purchase under ``horizon_s`` later, and their share."""
    seen = with_next_purchase(behaviors, "pv")
    converts = F.col("next_buy_ts").isNotNull() & (
        _gap_us(F.col("next_buy_ts"), F.col("ts")) < F.lit(horizon_s * MICROS))
    out = seen.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("views"), F.count(F.when(converts, F.lit(1))).alias("converted"))
    return out.withColumn("conversion", F.col("converted").cast("double") / F.col("views"))


# -- latest action per user and item ----------------------------------------------

LATEST_COLUMNS = ["user_id", "item_id", "last_behavior", "last_ts", "last_event_id", "events"]


def _latest_of_distinct(events: DataFrame) -> DataFrame:
    last = F.max(F.struct("ts", "event_id", "behavior"))
    out = events.groupBy("user_id", "item_id").agg(last.alias("_l"), F.count(F.lit(1)).alias("events"))
    return out.select("user_id", "item_id", F.col("_l.behavior").alias("last_behavior"),
                      F.col("_l.ts").alias("last_ts"), F.col("_l.event_id").alias("last_event_id"), "events")


def user_item_latest_of(behaviors: DataFrame) -> DataFrame:
    """Each (user, item) pair's last event by ``(ts, event_id)`` and its number of events.

    One partial (map-side) aggregate per pair after removing redeliveries, so a
    hot pair shuffles one row per map task.
    """
    return _latest_of_distinct(dedup_events(behaviors, "event_id"))


def merge_latest(state: DataFrame, new_events: DataFrame) -> DataFrame:
    """Upsert events that the state has not seen into a latest-action table.

    ``new_events`` must hold only events absent from ``state`` (a streaming job
    removes redeliveries with its own de-duplication state).  A pair's last
    event is the later of the stored and the new one by ``(ts, event_id)``; an
    older late event only raises ``events``.
    """
    fresh = _latest_of_distinct(dedup_events(new_events, "event_id"))
    both = state.select(*LATEST_COLUMNS).unionByName(fresh)
    last = F.max(F.struct(F.col("last_ts").alias("ts"), F.col("last_event_id").alias("event_id"),
                          F.col("last_behavior").alias("behavior")))
    merged = both.groupBy("user_id", "item_id").agg(last.alias("_l"), F.sum("events").alias("events"))
    return merged.select("user_id", "item_id", F.col("_l.behavior").alias("last_behavior"),
                         F.col("_l.ts").alias("last_ts"), F.col("_l.event_id").alias("last_event_id"),
                         F.col("events").cast("bigint").alias("events"))


def items_viewed_next_of(behaviors: DataFrame, gap_s: int = SESSION_GAP_S, n: int = 5, bucket_s: int = 3600) -> DataFrame:
    """The ``n`` items most often viewed right after each item, by the same user and within ``gap_s``.

    Columns: ``item_id, rnk, next_item_id, cnt, share`` (of all steps from the item).
    """
    views = behaviors.where(F.col("behavior") == "pv").select("event_id", "user_id", "item_id", "ts")
    nb = neighbours(views, "user_id", ["item_id"], "ts", "event_id", bucket_s=bucket_s)
    steps = nb.where((F.col("_prev.item_id") != F.col("item_id")) & (_gap_us(F.col("ts"), F.col("_prev.ts")) <= F.lit(gap_s * MICROS)))
    counts = steps.groupBy(F.col("_prev.item_id").alias("item_id"), F.col("item_id").alias("next_item_id")).agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy("item_id").agg(F.sum("cnt").alias("_all"))
    order = Window.partitionBy("item_id").orderBy(F.desc("cnt"), "next_item_id")
    ranked = counts.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= n)
    return ranked.join(totals, "item_id").select("item_id", "rnk", "next_item_id", "cnt", (F.col("cnt") / F.col("_all")).alias("share"))


def user_retention_of(behaviors: DataFrame) -> DataFrame:
    """Of the users first active on a UTC day, how many are active again on each later day.

    Columns: ``cohort_day, day_no, cohort_users, active_users, retention``.
    """
    days = behaviors.groupBy("user_id").agg(F.collect_set(F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))).alias("_days"))
    active = days.select(F.array_min("_days").alias("cohort_day"), F.explode("_days").alias("_day"))
    counts = active.groupBy("cohort_day", F.datediff("_day", "cohort_day").alias("day_no")).agg(F.count(F.lit(1)).alias("active_users"))
    users = F.max(F.when(F.col("day_no") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", users).select(
        "cohort_day", "day_no", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


# -- query entry points: (spark, base location of the tables) -> DataFrame ---------

def user_sessions(spark: SparkSession, base: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    return user_sessions_of(tables.user_behavior(spark, base), gap_s)


def cart_abandonment(spark: SparkSession, base: str, horizon_s: int = CART_HORIZON_S) -> DataFrame:
    return cart_abandonment_of(tables.user_behavior(spark, base), horizon_s)


def view_to_buy_conversion(spark: SparkSession, base: str,
                           horizon_s: int = CONVERSION_HORIZON_S) -> DataFrame:
    return view_to_buy_conversion_of(tables.user_behavior(spark, base), horizon_s)


def user_item_latest(spark: SparkSession, base: str) -> DataFrame:
    return user_item_latest_of(tables.user_behavior(spark, base))


# -- the same results in SQL ----------------------------------------------------
# The same results stated as plain DuckDB SQL over tables registered under their
# names; the tests compare each job with its statement.


def items_viewed_next(spark: SparkSession, base: str) -> DataFrame:
    return items_viewed_next_of(tables.user_behavior(spark, base))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    return user_retention_of(tables.user_behavior(spark, base))



USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_behavior),
s AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS opens
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS session_no FROM s)
SELECT user_id, make_timestamp(min(epoch_us(ts))) AS session_start, make_timestamp(max(epoch_us(ts))) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys, count(DISTINCT item_id) AS items
FROM n GROUP BY user_id, session_no
"""

CART_ABANDONMENT_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_behavior WHERE behavior IN ('cart', 'buy')),
s AS (
  SELECT *, first_value(CASE WHEN behavior = 'buy' THEN epoch_us(ts) END IGNORE NULLS) OVER (
              PARTITION BY user_id, item_id ORDER BY ts, event_id
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS buy_us
  FROM e)
SELECT event_id, user_id, item_id, make_timestamp(epoch_us(ts)) AS cart_ts
FROM s
WHERE behavior = 'cart' AND (buy_us IS NULL OR buy_us - epoch_us(ts) >= 86400000000)
"""

VIEW_TO_BUY_CONVERSION_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_behavior WHERE behavior IN ('pv', 'buy')),
s AS (
  SELECT *, first_value(CASE WHEN behavior = 'buy' THEN epoch_us(ts) END IGNORE NULLS) OVER (
              PARTITION BY user_id, item_id ORDER BY ts, event_id
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS buy_us
  FROM e),
c AS (
  SELECT item_id, count(*) AS views,
         count(*) FILTER (WHERE buy_us IS NOT NULL AND buy_us - epoch_us(ts) < 3600000000) AS converted
  FROM s WHERE behavior = 'pv' GROUP BY item_id)
SELECT item_id, views, converted, CAST(converted AS DOUBLE) / views AS conversion FROM c
"""

USER_ITEM_LATEST_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_behavior),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, item_id) AS events
  FROM e)
SELECT user_id, item_id, behavior AS last_behavior, make_timestamp(epoch_us(ts)) AS last_ts,
       event_id AS last_event_id, events
FROM r WHERE rn = 1
"""

ITEMS_VIEWED_NEXT_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, item_id, ts FROM user_behavior WHERE behavior = 'pv'),
s AS (
  SELECT item_id, lead(item_id) OVER w AS next_item_id, epoch(lead(ts) OVER w) - epoch(ts) AS gap
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
c AS (SELECT item_id, next_item_id, count(*) AS cnt FROM s WHERE item_id <> next_item_id AND gap <= 1800 GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS rnk,
         sum(cnt) OVER (PARTITION BY item_id) AS total FROM c)
SELECT item_id, rnk, next_item_id, cnt, cnt / total AS share FROM r WHERE rnk <= 5
"""

USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM user_behavior),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS day_no, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM d JOIN f USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_users
"""
