"""Analyses of sign-in attempts: failure bursts, consecutive failures, runs,
takeover patterns and attacking addresses.

Event types are matched exactly, so ``FAIL`` or ``fail `` (trailing space) are
neither failures nor successes.  Rows sharing an ``event_id`` are redeliveries
of one event and count once everywhere in this module.

Per-user order questions go through the bucketed scans of
``operators.sequences`` and ``operators.bursts``: an account under steady
attack is split by time, not sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.functions.timefmt import floor_time, utc_day
from streamsight.operators.bursts import burst_groups
from streamsight.operators.dedup import dedup_events
from streamsight.operators.sequences import carry, close_neighbours, preceding
from streamsight.operators.windows import top_n
from streamsight.sources import tables

FAIL = "fail"
SUCCESS = "success"
LOGIN_FIELDS = ["user_id", "ip", "event_type"]


def failures(logins: DataFrame, fail: str = FAIL) -> DataFrame:
    return logins.where(F.col("event_type") == F.lit(fail))


def _gap_us(later, earlier):
    return F.unix_micros(later) - F.unix_micros(earlier)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


# -- bursts ------------------------------------------------------------------------

def login_fail_burst_of(logins: DataFrame, within_s: int = 2, min_count: int = 2,
                        bucket_s: int = 3600) -> DataFrame:
    """One alert per burst of at least ``min_count`` failures of a user.

    Columns: ``user_id, ip, event_type, ts, fail_count``; the row describes the
    burst's first failure.
    """
    groups = burst_groups(failures(logins), "user_id", LOGIN_FIELDS, "ts", "event_id",
                          within_s, min_count, bucket_s)
    return groups.select("user_id", F.col("first.ip").alias("ip"), F.col("first.event_type").alias("event_type"),
                         F.col("first.ts").alias("ts"), F.col("fail_count").cast("bigint").alias("fail_count"))


def login_fail_burst_by_ip_of(logins: DataFrame, within_s: int = 2, min_count: int = 2,
                              bucket_s: int = 3600) -> DataFrame:
    """The burst rule keyed by client address: ``ip, ts, user_id, fail_count, users``."""
    kept = failures(logins).where(F.col("ip").isNotNull())
    groups = burst_groups(kept, "ip", ["user_id"], "ts", "event_id", within_s, min_count, bucket_s,
                          distinct_of="user_id")
    return groups.select("ip", F.col("first.ts").alias("ts"), F.col("first.user_id").alias("user_id"),
                         F.col("fail_count").cast("bigint").alias("fail_count"),
                         F.col("distinct_count").cast("bigint").alias("users"))


# -- adjacent events -----------------------------------------------------------------

def _fail_pair(first, second, within_s: int):
    return ((first["event_type"] == FAIL) & (second["event_type"] == FAIL)
            & (_gap_us(second["ts"], first["ts"]) < F.lit(within_s * 1_000_000)))


def login_fail_consecutive_of(logins: DataFrame, within_s: int = 2, bucket_s: int = 3600) -> DataFrame:
    """Each failure whose very next event of the user is a failure under ``within_s`` later.

    Columns: ``user_id, first_ip, event_type, first_ts, second_ts, first_event_id,
    second_event_id``.  The alert takes the user and type of the second event and
    the address of the first.
    """
    nb = close_neighbours(logins, "user_id", ["ip", "event_type"], within_s, bucket_s=bucket_s)
    me = F.struct("ts", "event_id", "ip", "event_type")
    pairs = nb.where(F.col("_next").isNotNull() & _fail_pair(me, F.col("_next"), within_s))
    return pairs.select(
        "user_id", F.col("ip").alias("first_ip"), F.col("_next.event_type").alias("event_type"),
        F.col("ts").alias("first_ts"), F.col("_next.ts").alias("second_ts"),
        F.col("event_id").alias("first_event_id"), F.col("_next.event_id").alias("second_event_id"))


def login_fail_runs_of(logins: DataFrame, within_s: int = 2, bucket_s: int = 3600) -> DataFrame:
    """Maximal runs of consecutive failures, each under ``within_s`` after the previous.

    A run's events are exactly those linked to a neighbour by a consecutive
    failure pair, so a run is cut at each event that has no link to its
    predecessor; runs are then numbered by their first event with a forward
    carry over the linked events only.
    """
    nb = close_neighbours(logins, "user_id", ["ip", "event_type"], within_s, bucket_s=bucket_s)
    me = F.struct("ts", "event_id", "ip", "event_type")
    link_prev = F.col("_prev").isNotNull() & _fail_pair(F.col("_prev"), me, within_s)
    link_next = F.col("_next").isNotNull() & _fail_pair(me, F.col("_next"), within_s)
    members = (nb.withColumn("_lp", F.coalesce(link_prev, F.lit(False)))
               .withColumn("_ln", F.coalesce(link_next, F.lit(False)))
               .where(F.col("_lp") | F.col("_ln")))
    start = F.when(~F.col("_lp"), F.col("event_id"))
    runs = carry(members.select("user_id", "ts", "event_id", "ip", "_lp"), "user_id", start, "run_id",
                 "ts", "event_id", bucket_s=bucket_s, dedup=False)
    return runs.groupBy("user_id", "run_id").agg(
        F.min("ts").alias("run_start"), F.max("ts").alias("run_end"),
        F.count(F.lit(1)).alias("failures"), F.countDistinct("ip").alias("ips"),
    ).select("user_id", "run_start", "run_end", "failures", "ips", F.col("run_id").alias("first_event_id"))


def login_fail_then_success_of(logins: DataFrame, within_s: int = 60, bucket_s: int = 3600) -> DataFrame:
    """Successes right after two failures of the same user, the last under ``within_s`` before."""
    seen = preceding(logins, "user_id", ["ip", "event_type"], 2, bucket_s=bucket_s)
    last = F.col("_prev1")
    flagged = seen.where(
        (F.col("event_type") == SUCCESS) & (last["event_type"] == FAIL) & (F.col("_prev2.event_type") == FAIL)
        & (_gap_us(F.col("ts"), last["ts"]) < F.lit(within_s * 1_000_000)))
    return flagged.select(
        F.col("event_id").alias("success_event_id"), "user_id", F.col("ts").alias("success_ts"),
        F.col("ip").alias("success_ip"), last["ts"].alias("last_fail_ts"), last["ip"].alias("last_fail_ip"))


def purchases_after_takeover_of(logins: DataFrame, behaviors: DataFrame, horizon_s: int = 24 * 3600) -> DataFrame:
    """Purchases less than ``horizon_s`` after a suspicious sign-in to the same account.

    A sign-in is suspicious when ``login_fail_then_success_of`` flags it.  One row per purchase,
    with the last such sign-in at or before it: ``event_id, user_id, item_id, buy_ts,
    sign_in_event_id, sign_in_ts, sign_in_ip``.
    """
    sign_ins = login_fail_then_success_of(logins).select(
        "user_id", F.col("success_ts").alias("ts"), F.struct(F.lit(0).alias("buys"), F.col("success_event_id").alias("id")).alias("place"),
        F.struct(F.col("success_event_id").alias("id"), F.col("success_ts").alias("ts"), F.col("success_ip").alias("ip")).alias("sign_in"))
    # In the same second a sign-in comes before a purchase.
    buys = behaviors.where(F.col("behavior") == "buy").select(
        "user_id", "ts", F.struct(F.lit(1).alias("buys"), F.col("event_id").alias("id")).alias("place"), "item_id")
    joined = carry(buys.unionByName(sign_ins, allowMissingColumns=True), "user_id", F.col("sign_in"), "last_sign_in",
                   "ts", "place")
    soon = _gap_us(F.col("ts"), F.col("last_sign_in.ts")) < F.lit(horizon_s * 1_000_000)
    return joined.where((F.col("place.buys") == 1) & soon).select(
        F.col("place.id").alias("event_id"), "user_id", "item_id", F.col("ts").alias("buy_ts"),
        F.col("last_sign_in.id").alias("sign_in_event_id"), F.col("last_sign_in.ts").alias("sign_in_ts"),
        F.col("last_sign_in.ip").alias("sign_in_ip"))


# -- per-address and per-user summaries ---------------------------------------------------

def _ip_hour_failures(logins: DataFrame) -> DataFrame:
    """Per (hour, ip, user): distinct failures.  Copies collapse in the first,
    map-side-combined level, so no level needs a distinct aggregate."""
    kept = failures(logins).where(F.col("ip").isNotNull())
    hour = floor_time("ts", 3600).alias("hour_start")
    per_event = kept.groupBy(hour, "ip", "user_id", "event_id").agg(F.count(F.lit(1)).alias("_c"))
    return per_event.groupBy("hour_start", "ip", "user_id").agg(F.count(F.lit(1)).alias("_f"))


def attacking_ips_of(logins: DataFrame, n: int = 10) -> DataFrame:
    per_ip = _ip_hour_failures(logins).groupBy("hour_start", "ip").agg(
        F.sum("_f").cast("bigint").alias("failures"), F.count(F.lit(1)).alias("users"))
    ranked = top_n(per_ip, "hour_start", [F.col("failures").desc(), F.col("ip").asc()], n)
    return ranked.select("hour_start", "rnk", "ip", "failures", "users")


def ip_many_users_of(logins: DataFrame, threshold: int = 3) -> DataFrame:
    per_ip = _ip_hour_failures(logins).groupBy("hour_start", "ip").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_f").cast("bigint").alias("failures"))
    return per_ip.where(F.col("users") >= threshold)


def login_user_daily_summary_of(logins: DataFrame) -> DataFrame:
    events = dedup_events(logins, "event_id")
    kind = F.col("event_type")
    out = events.groupBy("user_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(kind == FAIL).alias("failures"),
        _count_if(kind == SUCCESS).alias("successes"),
        _count_if(~kind.isin(FAIL, SUCCESS) | kind.isNull()).alias("other"),
        F.countDistinct("ip").alias("ips"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return out


# -- query entry points: (spark, base location of the tables) -> DataFrame ---------

def login_fail_burst(spark: SparkSession, base: str, within_s: int = 2, min_count: int = 2) -> DataFrame:
    return login_fail_burst_of(tables.login_events(spark, base), within_s, min_count)


def login_fail_burst_by_ip(spark: SparkSession, base: str, within_s: int = 2, min_count: int = 2) -> DataFrame:
    return login_fail_burst_by_ip_of(tables.login_events(spark, base), within_s, min_count)


def login_fail_consecutive(spark: SparkSession, base: str, within_s: int = 2) -> DataFrame:
    return login_fail_consecutive_of(tables.login_events(spark, base), within_s)


def login_fail_runs(spark: SparkSession, base: str, within_s: int = 2) -> DataFrame:
    return login_fail_runs_of(tables.login_events(spark, base), within_s)


def purchases_after_takeover(spark: SparkSession, base: str) -> DataFrame:
    return purchases_after_takeover_of(tables.login_events(spark, base), tables.user_behavior(spark, base))


def login_fail_then_success(spark: SparkSession, base: str, within_s: int = 60) -> DataFrame:
    return login_fail_then_success_of(tables.login_events(spark, base), within_s)


def attacking_ips(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return attacking_ips_of(tables.login_events(spark, base), n)


def ip_many_users(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    return ip_many_users_of(tables.login_events(spark, base), threshold)


def login_user_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return login_user_daily_summary_of(tables.login_events(spark, base))


def login_event_dedup(spark: SparkSession, base: str) -> DataFrame:
    return dedup_events(tables.login_events(spark, base), "event_id")


# -- the same results in SQL ----------------------------------------------------
# The same results stated as plain DuckDB SQL over tables registered under their
# names; the tests compare each job with its statement.

LOGIN_FAIL_BURST_SQL = """
WITH f AS (SELECT DISTINCT * FROM login_events WHERE event_type = 'fail'),
g AS (
  SELECT *, min(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY epoch_us(ts)
                                    RANGE BETWEEN 2000000 PRECEDING AND CURRENT ROW) AS flush
  FROM f),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, flush ORDER BY ts, event_id) AS rn,
         count(*) OVER (PARTITION BY user_id, flush) AS fail_count
  FROM g)
SELECT user_id, ip, event_type, make_timestamp(epoch_us(ts)) AS ts, fail_count
FROM r WHERE rn = 1 AND fail_count >= 2
"""

LOGIN_FAIL_CONSECUTIVE_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events),
s AS (
  SELECT *, lead(event_id) OVER w AS next_id, lead(ts) OVER w AS next_ts, lead(event_type) OVER w AS next_type
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id))
SELECT user_id, ip AS first_ip, event_type, make_timestamp(epoch_us(ts)) AS first_ts,
       make_timestamp(epoch_us(next_ts)) AS second_ts, event_id AS first_event_id, next_id AS second_event_id
FROM s
WHERE event_type = 'fail' AND next_type = 'fail' AND epoch_us(next_ts) - epoch_us(ts) < 2000000
"""

PURCHASES_AFTER_TAKEOVER_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM login_events),
ordered AS (
  SELECT *, lag(event_type) OVER w AS type1, lag(event_type, 2) OVER w AS type2, lag(ts) OVER w AS ts1
  FROM attempts WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
suspicious AS (
  SELECT * FROM ordered
  WHERE event_type = 'success' AND type1 = 'fail' AND type2 = 'fail' AND ts - ts1 < INTERVAL 60 SECOND)
SELECT b.event_id, b.user_id, b.item_id, b.ts AS buy_ts, s.event_id AS sign_in_event_id, s.ts AS sign_in_ts,
       s.ip AS sign_in_ip
FROM (SELECT DISTINCT * FROM user_behavior WHERE behavior = 'buy') b
JOIN suspicious s ON s.user_id = b.user_id AND s.ts <= b.ts AND b.ts - s.ts < INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY b.event_id ORDER BY s.ts DESC, s.event_id DESC) = 1
"""

ATTACKING_IPS_SQL = """
WITH f AS (SELECT DISTINCT * FROM login_events WHERE event_type = 'fail' AND ip IS NOT NULL),
counts AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS hour_start, ip,
         count(*) AS failures, count(DISTINCT user_id) AS users
  FROM f GROUP BY ALL),
ranked AS (
  SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY failures DESC, ip) AS INTEGER) AS rnk,
         ip, failures, users
  FROM counts)
SELECT * FROM ranked WHERE rnk <= 10
"""

IP_MANY_USERS_SQL = """
WITH f AS (SELECT DISTINCT * FROM login_events WHERE event_type = 'fail' AND ip IS NOT NULL)
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS hour_start, ip,
       count(DISTINCT user_id) AS users, count(*) AS failures
FROM f GROUP BY ALL HAVING count(DISTINCT user_id) >= 3
"""

LOGIN_USER_DAILY_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM login_events)
SELECT user_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
       count(*) AS attempts,
       count(*) FILTER (WHERE event_type = 'fail') AS failures,
       count(*) FILTER (WHERE event_type = 'success') AS successes,
       count(*) FILTER (WHERE event_type NOT IN ('fail', 'success')) AS other,
       count(DISTINCT ip) AS ips,
       make_timestamp(min(epoch_us(ts))) AS first_ts, make_timestamp(max(epoch_us(ts))) AS last_ts
FROM e GROUP BY ALL
"""

LOGIN_EVENT_DEDUP_SQL = """
SELECT DISTINCT event_id, user_id, ip, event_type, make_timestamp(epoch_us(ts)) AS ts FROM login_events
"""


# -- address and account clusters ------------------------------------------------

def login_ip_user_components_of(logins: DataFrame) -> DataFrame:
    """Accounts and addresses linked by failed sign-ins, grouped into connected clusters.

    Nodes are structs ``(kind, user_id, ip)`` with users (kind 0) ordered before
    addresses (kind 1), so the smallest node of a component is its smallest
    user.  Columns: ``user_id, component, component_users, component_ips``.
    """
    from streamsight.operators.components import component_roots

    pairs = failures(logins).where(F.col("ip").isNotNull()).select("user_id", "ip").distinct()
    user_node = F.struct(F.lit(0).alias("kind"), F.col("user_id").alias("user_id"),
                         F.lit(None).cast("string").alias("ip"))
    ip_node = F.struct(F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("user_id"),
                       F.col("ip").alias("ip"))
    roots = component_roots(pairs.select(user_node.alias("a"), ip_node.alias("b")))
    sizes = roots.groupBy("root").agg(
        F.count(F.when(F.col("node.kind") == 0, F.lit(1))).alias("component_users"),
        F.count(F.when(F.col("node.kind") == 1, F.lit(1))).alias("component_ips"))
    users = roots.where(F.col("node.kind") == 0).join(sizes, "root")
    return users.select(F.col("node.user_id").alias("user_id"), F.col("root.user_id").alias("component"),
                        "component_users", "component_ips")


def login_ip_user_components(spark: SparkSession, base: str) -> DataFrame:
    return login_ip_user_components_of(tables.login_events(spark, base))
