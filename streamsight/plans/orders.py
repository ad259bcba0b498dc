"""Analyses of order life-cycle events: payment outcomes, timeouts, delays,
orphan payments and the current state of each order.

A creation is an event typed exactly ``create`` and a payment one typed exactly
``pay``; ``PAY``, nulls and other types are skipped.  Rows sharing an
``event_id`` count once.  Every outcome is found by one ordered scan that hands
each event the first payment after it (``operators.sequences.carry`` run
backwards), keyed by order and split by time, so no order and no hour of the
table lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.functions.timefmt import MICROS, seconds_between, utc_day
from streamsight.operators.dedup import dedup_events
from streamsight.operators.sequences import carry
from streamsight.sources import tables

CREATE = "create"
PAY = "pay"
SUCCESS = "success"
TIMEOUT = "timeout"
DEADLINE_S = 900


def next_payment(orders: DataFrame, keys: str | list[str] | None = "order_id", bucket_s: int = 3600,
                 pay: str = PAY) -> DataFrame:
    """Each distinct event with ``_pay``: the first later payment (struct of
    ``ts, event_id, order_id``) of the same key in ``(ts, event_id)`` order, or null.

    With ``keys=None`` the whole table is one timeline; it is then cut into
    ``bucket_s`` spans and the spans are scanned in parallel.
    """
    value = F.when(F.col("event_type") == F.lit(pay), F.struct("ts", "event_id", "order_id"))
    return carry(orders, keys, value, "_pay", "ts", "event_id", bucket_s=bucket_s, backward=True,
                 include_current=False)


def payment_outcomes_of(orders: DataFrame, within_s: int = DEADLINE_S, keys: str | list[str] | None = "order_id",
                        bucket_s: int = 3600, create: str = CREATE, pay: str = PAY,
                        labels: tuple[str, str] = (SUCCESS, TIMEOUT)) -> DataFrame:
    """One row per creation: ``create_event_id, order_id, status, created_ts, paid_ts``.

    ``success`` when the first later payment comes under ``within_s`` after the
    creation, else ``timeout``.  A success carries the payment's order id, a
    timeout the creation's; they differ only when ``keys`` is None.
    """
    scanned = next_payment(orders.select("event_id", "order_id", "event_type", "ts"), keys, bucket_s, pay)
    creations = scanned.where(F.col("event_type") == F.lit(create))
    in_time = F.col("_pay").isNotNull() & (
        F.unix_micros(F.col("_pay.ts")) - F.unix_micros("ts") < F.lit(within_s * MICROS))
    ok, late = labels
    return creations.select(
        F.col("event_id").alias("create_event_id"),
        F.when(in_time, F.col("_pay.order_id")).otherwise(F.col("order_id")).alias("order_id"),
        F.when(in_time, F.lit(ok)).otherwise(F.lit(late)).alias("status"),
        F.col("ts").alias("created_ts"),
        F.when(in_time, F.col("_pay.ts")).alias("paid_ts"),
    )


def split_outcomes(outcomes: DataFrame, success: str = SUCCESS) -> tuple[DataFrame, DataFrame]:
    """The main output (paid in time) and the side output (timed out)."""
    paid = outcomes.where(F.col("status") == F.lit(success))
    timed_out = outcomes.where(F.col("status") != F.lit(success))
    return paid, timed_out


def order_paths_of(orders: DataFrame) -> DataFrame:
    """The courses that orders take: ``path, orders, share, mean_seconds, max_seconds``.

    A path is the types of an order's events in ``(ts, event_id)`` order, joined by ``>``, a null type as ``?``; the
    seconds are those from its first to its last event.  Rows sharing an ``event_id`` are one event.
    """
    moments = F.array_sort(F.collect_set(F.struct("ts", "event_id", "event_type")))
    per_order = orders.groupBy("order_id").agg(moments.alias("_events")).select(
        F.array_join(F.transform("_events", lambda e: F.coalesce(e["event_type"], F.lit("?"))), ">").alias("path"),
        (F.unix_micros(F.element_at("_events", -1)["ts"]) - F.unix_micros(F.element_at("_events", 1)["ts"])).alias("_us"))
    paths = per_order.groupBy("path").agg(F.count(F.lit(1)).alias("orders"), F.avg("_us").alias("_mean"), F.max("_us").alias("_max"))
    return paths.select("path", "orders", (F.col("orders") / paths.select(F.sum("orders")).scalar()).alias("share"),
                        (F.col("_mean") / MICROS).alias("mean_seconds"), F.floor(F.col("_max") / MICROS).alias("max_seconds"))


def creation_delays(orders: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Each creation that is paid later, with ``delay_seconds`` to its first payment."""
    scanned = next_payment(orders.select("event_id", "order_id", "event_type", "ts"), "order_id", bucket_s)
    paid = scanned.where((F.col("event_type") == CREATE) & F.col("_pay").isNotNull())
    return paid.select(
        F.col("event_id").alias("create_event_id"), "order_id", F.col("ts").alias("created_ts"),
        F.col("_pay.ts").alias("paid_ts"), seconds_between(F.col("_pay.ts"), F.col("ts")).alias("delay_seconds"))


def order_timeout_daily_of(orders: DataFrame, within_s: int = DEADLINE_S) -> DataFrame:
    out = payment_outcomes_of(orders, within_s).groupBy(utc_day("created_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("creations"),
        F.count(F.when(F.col("status") == SUCCESS, F.lit(1))).alias("successes"),
        F.count(F.when(F.col("status") == TIMEOUT, F.lit(1))).alias("timeouts"),
    )
    return out.withColumn("timeout_rate", F.col("timeouts").cast("double") / F.col("creations"))


def late_payments_of(orders: DataFrame, within_s: int = DEADLINE_S) -> DataFrame:
    return creation_delays(orders).where(F.col("delay_seconds") >= within_s)


def payment_delay_quantiles_of(orders: DataFrame) -> DataFrame:
    """Exact nearest-rank quantiles of payment delays per UTC day of creation.

    Delays are counted per ``(day, delay)`` first, a map-side combined
    aggregate whose size is bounded by the distinct delays, and each day's
    cumulative counts then give the value at rank ``ceil(q * n)``.  No day's
    raw rows are gathered in one place.
    """
    from pyspark.sql import Window

    delays = creation_delays(orders).select(utc_day("created_ts").alias("day"), "delay_seconds")
    hist = delays.groupBy("day", "delay_seconds").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("day").orderBy("delay_seconds")
    cum = hist.select("day", "delay_seconds", "_n",
                      F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                      F.sum("_n").over(Window.partitionBy("day")).alias("_total"))

    def at(q: float):
        rank = F.ceil(F.col("_total") * F.lit(q))
        return F.min(F.when(F.col("_cum") >= rank, F.col("delay_seconds"))).alias(f"p{int(q * 100)}")

    return cum.groupBy("day").agg(
        F.first("_total").cast("bigint").alias("paid"), at(0.5), at(0.9), at(0.99),
        F.max("delay_seconds").alias("max_delay"),
    )


def approx_payment_delay_quantiles_of(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles from Spark's mergeable quantile sketch (``percentile_approx``),
    within ``1 / accuracy`` of rank, built with partial aggregation."""
    delays = creation_delays(orders).select(utc_day("created_ts").alias("day"), "delay_seconds")
    qs = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy)
    out = delays.groupBy("day").agg(F.count(F.lit(1)).alias("paid"), qs.alias("_q"))
    return out.select("day", "paid", *[F.col("_q")[i].cast("bigint").alias(n)
                                       for i, n in enumerate(["p50", "p90", "p99"])])


def orphan_payments_of(orders: DataFrame) -> DataFrame:
    """Payments of orders that have no creation anywhere.

    The set of created orders is found by an aggregate and anti-joined; the
    planner picks the join strategy from its measured size.
    """
    created = orders.where(F.col("event_type") == CREATE).select("order_id").distinct()
    pays = dedup_events(orders.where(F.col("event_type") == PAY), "event_id")
    return pays.join(created, "order_id", "left_anti").select("event_id", "order_id", "ts")


def order_state_of(orders: DataFrame, within_s: int = DEADLINE_S, bucket_s: int = 3600) -> DataFrame:
    """One current row per order: ``order_id, created_ts, paid_ts, status, events``.

    ``created_ts`` is the first creation, ``paid_ts`` the first payment after
    it (or the first payment when there is no creation).  Status is
    ``no_create``, ``unpaid``, ``paid`` (under ``within_s``) or ``paid_late``.
    """
    scanned = next_payment(orders.select("event_id", "order_id", "event_type", "ts"), "order_id", bucket_s)
    first_create = F.min(F.when(F.col("event_type") == CREATE, F.struct("ts", "event_id", "_pay")))
    first_pay = F.min(F.when(F.col("event_type") == PAY, F.struct("ts", "event_id")))
    per_order = scanned.groupBy("order_id").agg(
        first_create.alias("_c"), first_pay.alias("_p"), F.count(F.lit(1)).alias("events"))
    created = F.col("_c.ts")
    paid = F.when(F.col("_c").isNotNull(), F.col("_c._pay.ts")).otherwise(F.col("_p.ts"))
    status = (F.when(created.isNull(), F.lit("no_create"))
              .when(paid.isNull(), F.lit("unpaid"))
              .when(F.unix_micros(paid) - F.unix_micros(created) < F.lit(within_s * MICROS), F.lit("paid"))
              .otherwise(F.lit("paid_late")))
    return per_order.select("order_id", created.alias("created_ts"), paid.alias("paid_ts"),
                            status.alias("status"), "events")


# -- query entry points: (spark, base location of the tables) -> DataFrame ---------

def order_payment_status(spark: SparkSession, base: str, within_s: int = DEADLINE_S) -> DataFrame:
    return payment_outcomes_of(tables.order_events(spark, base), within_s)


def order_status_unkeyed(spark: SparkSession, base: str, within_s: int = DEADLINE_S) -> DataFrame:
    return payment_outcomes_of(tables.order_events(spark, base), within_s, keys=None, bucket_s=within_s)


def order_timeout_daily(spark: SparkSession, base: str) -> DataFrame:
    return order_timeout_daily_of(tables.order_events(spark, base))


def order_payment_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return payment_delay_quantiles_of(tables.order_events(spark, base))


def approx_payment_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_payment_delay_quantiles_of(tables.order_events(spark, base))


def late_payments(spark: SparkSession, base: str) -> DataFrame:
    return late_payments_of(tables.order_events(spark, base))


def orphan_payments(spark: SparkSession, base: str) -> DataFrame:
    return orphan_payments_of(tables.order_events(spark, base))


def order_event_dedup(spark: SparkSession, base: str) -> DataFrame:
    return dedup_events(tables.order_events(spark, base), "event_id")


def order_state_upsert(spark: SparkSession, base: str) -> DataFrame:
    return order_state_of(tables.order_events(spark, base))


# -- the same results in SQL ----------------------------------------------------
# The same results stated as plain DuckDB SQL over tables registered under their
# names; the tests compare each job with its statement.

ORDER_PAYMENT_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events WHERE event_type IN ('create', 'pay')),
s AS (
  SELECT *, first_value(CASE WHEN event_type = 'pay' THEN epoch_us(ts) END IGNORE NULLS) OVER (
              PARTITION BY order_id ORDER BY ts, event_id
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS pay_us
  FROM e),
c AS (SELECT *, pay_us IS NOT NULL AND pay_us - epoch_us(ts) < 900000000 AS ok FROM s WHERE event_type = 'create')
SELECT event_id AS create_event_id, order_id, CASE WHEN ok THEN 'success' ELSE 'timeout' END AS status,
       make_timestamp(epoch_us(ts)) AS created_ts, CASE WHEN ok THEN make_timestamp(pay_us) END AS paid_ts
FROM c
"""

ORDER_TIMEOUT_DAILY_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events WHERE event_type IN ('create', 'pay')),
s AS (
  SELECT *, first_value(CASE WHEN event_type = 'pay' THEN epoch_us(ts) END IGNORE NULLS) OVER (
              PARTITION BY order_id ORDER BY ts, event_id
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS pay_us
  FROM e),
c AS (
  SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
         pay_us IS NOT NULL AND pay_us - epoch_us(ts) < 900000000 AS ok
  FROM s WHERE event_type = 'create')
SELECT day, count(*) AS creations, count(*) FILTER (WHERE ok) AS successes,
       count(*) FILTER (WHERE NOT ok) AS timeouts,
       CAST(count(*) FILTER (WHERE NOT ok) AS DOUBLE) / count(*) AS timeout_rate
FROM c GROUP BY day
"""

LATE_PAYMENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events WHERE event_type IN ('create', 'pay')),
s AS (
  SELECT *, first_value(CASE WHEN event_type = 'pay' THEN epoch_us(ts) END IGNORE NULLS) OVER (
              PARTITION BY order_id ORDER BY ts, event_id
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS pay_us
  FROM e)
SELECT event_id AS create_event_id, order_id, make_timestamp(epoch_us(ts)) AS created_ts,
       make_timestamp(pay_us) AS paid_ts, CAST((pay_us - epoch_us(ts)) // 1000000 AS BIGINT) AS delay_seconds
FROM s WHERE event_type = 'create' AND pay_us - epoch_us(ts) >= 900000000
"""

ORPHAN_PAYMENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events)
SELECT event_id, order_id, make_timestamp(epoch_us(ts)) AS ts
FROM e
WHERE event_type = 'pay'
  AND order_id NOT IN (SELECT order_id FROM e WHERE event_type = 'create')
"""

ORDER_EVENT_DEDUP_SQL = """
SELECT DISTINCT event_id, order_id, event_type, make_timestamp(epoch_us(ts)) AS ts FROM order_events
"""


def order_paths(spark: SparkSession, base: str) -> DataFrame:
    return order_paths_of(tables.order_events(spark, base))


ORDER_PATHS_SQL = """
WITH events AS (SELECT DISTINCT event_id, order_id, event_type, ts FROM order_events),
paths AS (
    SELECT string_agg(coalesce(event_type, '?'), '>' ORDER BY ts, event_id) AS path, epoch(max(ts)) - epoch(min(ts)) AS seconds
    FROM events GROUP BY order_id)
SELECT path, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share, avg(seconds) AS mean_seconds,
       CAST(floor(max(seconds)) AS BIGINT) AS max_seconds
FROM paths GROUP BY path
"""
