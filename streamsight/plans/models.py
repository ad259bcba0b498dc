"""Learned scores over the event tables: order timeout risk, sign-in attack
scores, item demand forecasts, and chances that carts are bought.

All of them learn from the whole table with distributed Spark jobs: features are
built with window functions and aggregates, the timeout model is a Spark ML
logistic regression, the attack detector learns per-account and per-address
baselines as grouped statistics, the forecaster fits an hour-of-day
profile and a recent level per item, and carts are judged by how earlier ones
of the same user and item ended.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsight.functions.timefmt import MICROS, epoch_micros, floor_time, time_bucket
from streamsight.operators.dedup import dedup_events
from streamsight.plans.journeys import CART_HORIZON_S, with_next_purchase
from streamsight.plans.login import FAIL, SUCCESS
from streamsight.plans.orders import CREATE, TIMEOUT, payment_outcomes_of
from streamsight.session import scratch_path
from streamsight.sources import tables

# -- order timeout risk ------------------------------------------------------------------


def creation_features(orders: DataFrame) -> DataFrame:
    """Per creation, what is known when it happens: hour of day, weekday, whether the
    order was created before, and how many of its events came earlier."""
    events = dedup_events(orders, "event_id")
    w = Window.partitionBy("order_id").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = events.select(
        "event_id", "order_id", "event_type", "ts",
        F.count(F.lit(1)).over(w).alias("prior_events"),
        F.count(F.when(F.col("event_type") == CREATE, F.lit(1))).over(w).alias("prior_creates"))
    creates = prior.where(F.col("event_type") == CREATE)
    return creates.select(
        F.col("event_id").alias("create_event_id"), "order_id", F.col("ts").alias("created_ts"),
        F.hour("ts").alias("hour"), (F.dayofweek("ts") - 1).alias("weekday"),
        F.col("prior_events").cast("double").alias("prior_events"),
        (F.col("prior_creates") > 0).cast("double").alias("repeat_create"))


def order_timeout_classifier_of(orders: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Timeout probability for every creation from a logistic regression.

    The model is trained on the creations of the earliest ``train_fraction`` of
    the time range and scores all of them; ``split`` tells which were held
    out.  Columns: ``create_event_id, order_id, created_ts, split, timed_out,
    timeout_probability``.
    """
    outcomes = payment_outcomes_of(orders).select(
        "create_event_id", (F.col("status") == TIMEOUT).cast("double").alias("timed_out"))
    data = creation_features(orders).join(outcomes, "create_event_id")
    lo, hi = data.agg(F.min(F.unix_micros("created_ts")), F.max(F.unix_micros("created_ts"))).first()
    cut = F.timestamp_micros(F.lit(int(lo + (hi - lo) * train_fraction)))
    data = data.withColumn("split", F.when(F.col("created_ts") < cut, "train").otherwise("test"))
    stages = [
        OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["hour_vec", "weekday_vec", "prior_events", "repeat_create"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="timed_out", regParam=0.01, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select("create_event_id", "order_id", "created_ts", "split", "timed_out",
                         vector_to_array("probability")[1].alias("timeout_probability"))


# -- sign-in attack scores -----------------------------------------------------------------


def login_attack_detector_of(logins: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Per account and hour: activity, its deviation from the account's and the
    addresses' normal hours, and an attack flag.

    Normal behaviour is learned without labels: per account, the median and
    median absolute deviation of its hourly failure counts; per address, the
    same over the address's hours.  The score of an account-hour is the largest
    of the account's deviation from itself, from all accounts' hours, and the
    deviations of the addresses it failed from.  Columns: ``hour_start, user_id, attempts,
    failures, failure_ips, score, is_attack``.
    """
    events = dedup_events(logins, "event_id").withColumn("hour_start", floor_time("ts", 3600))
    is_fail = F.col("event_type") == FAIL
    user_hours = events.groupBy("user_id", "hour_start").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(is_fail, F.lit(1))).alias("failures"),
        F.count(F.when(F.col("event_type") == SUCCESS, F.lit(1))).alias("successes"),
        F.countDistinct(F.when(is_fail, F.col("ip"))).alias("failure_ips"))

    def baseline(hours: DataFrame, key: str, value: str) -> DataFrame:
        med = hours.groupBy(key).agg(F.percentile(value, 0.5).alias("_med"))
        dev = hours.join(med, key).groupBy(key, "_med").agg(
            F.percentile(F.abs(F.col(value) - F.col("_med")), 0.5).alias("_mad"))
        return dev.select(key, "_med", F.greatest(F.col("_mad"), F.lit(1.0)).alias("_mad"))

    ub = baseline(user_hours, "user_id", "failures")
    scored_users = user_hours.join(ub, "user_id").withColumn(
        "user_score", (F.col("failures") - F.col("_med")) / F.col("_mad")).drop("_med", "_mad")

    fails = events.where(is_fail & F.col("ip").isNotNull())
    ip_hours = fails.groupBy("ip", "hour_start").agg(F.count(F.lit(1)).alias("failures"))
    ib = baseline(ip_hours, "ip", "failures")
    ip_scores = ip_hours.join(ib, "ip").select(
        "ip", "hour_start", ((F.col("failures") - F.col("_med")) / F.col("_mad")).alias("ip_score"))
    per_user_ip = fails.select("user_id", "ip", "hour_start").distinct().join(ip_scores, ["ip", "hour_start"])
    worst_ip = per_user_ip.groupBy("user_id", "hour_start").agg(F.max("ip_score").alias("ip_score"))

    out = scored_users.join(worst_ip, ["user_id", "hour_start"], "left")
    # An account that is always attacked looks normal to itself, so compare it with all accounts too.
    usual = user_hours.agg(F.percentile_approx("failures", 0.5)).first()[0] or 0
    spread = user_hours.agg(F.percentile_approx(F.abs(F.col("failures") - usual), 0.5)).first()[0] or 0
    among_all = (F.col("failures") - F.lit(usual)) / F.lit(float(max(1, spread)))
    score = F.greatest(F.col("user_score"), among_all, F.coalesce(F.col("ip_score"), F.lit(0.0)))
    return out.select("hour_start", "user_id", "attempts", "failures", "failure_ips",
                      score.alias("score"), (score >= threshold).alias("is_attack"))


# -- item demand forecast -------------------------------------------------------------------


def item_demand_forecast_of(behaviors: DataFrame, horizon_h: int = 6, level_h: int = 24) -> DataFrame:
    """Views of every viewed item for the next ``horizon_h`` hours.

    An item's history is its views per hour, with hours without views as zero.
    The forecast for an hour is the item's recent level (mean hourly views over
    the last ``level_h`` hours of data) times the hour's profile over all items
    (share of views at that hour of the day, against an even spread).
    Columns: ``item_id, total_views, forecast_hour`` (the hour's end, UTC),
    ``forecast_views, level, profile``.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600)
    hourly = behaviors.where(F.col("behavior") == "pv").groupBy("item_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("views"))
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    first, last = first or 0, last or 0
    recent = F.when(F.col("hour") > last - level_h, F.col("views")).otherwise(0)
    items = hourly.groupBy("item_id").agg(
        F.sum("views").alias("total_views"), (F.sum(recent) / min(level_h, last - first + 1)).alias("level"))
    # 24 sums at most: views by hour of the day, over the number of such hours in the data.
    by_hour = {r[0]: r[1] for r in hourly.groupBy(F.col("hour") % 24).agg(F.sum("views")).collect()}
    hours = {h: len(range(first + (h - first) % 24, last + 1, 24)) for h in range(24)}
    usual = sum(by_hour.values()) / (last - first + 1)
    profile = [by_hour.get(h, 0) / hours[h] / usual if hours[h] and usual else 1.0 for h in range(24)]
    ahead = items.withColumn("_hour", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon_h)))).withColumn(
        "profile", F.element_at(F.array(*map(F.lit, profile)), (F.col("_hour") % 24 + 1).cast("int")))
    return ahead.select("item_id", "total_views", F.timestamp_seconds((F.col("_hour") + 1) * 3600).alias("forecast_hour"),
                        (F.col("level") * F.col("profile")).alias("forecast_views"), "level", "profile")


# -- purchases of carts ---------------------------------------------------------------------

DAY_S = 86400


def _ended_before(carts: DataFrame, *keys: str) -> DataFrame:
    """Per key and day on which it has a cart: how many earlier carts had ended by then, and how many were bought."""
    ended = carts.groupBy(*keys, F.col("known_day").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("y"))
    asked = carts.select(*keys, "day").distinct().withColumns({"n": F.lit(0), "y": F.lit(0)})
    daily = ended.unionByName(asked).groupBy(*keys, "day").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    so_far = Window.partitionBy(*keys).orderBy("day")  # at most a row for each day
    name = "_".join(keys) or "all"
    return daily.select(*keys, "day", F.sum("n").over(so_far).alias(f"{name}_ended"), F.sum("y").over(so_far).alias(f"{name}_bought"))


def cart_purchase_chance_of(behaviors: DataFrame, horizon_s: int = CART_HORIZON_S, weight: float = 100.0) -> DataFrame:
    """For every cart, the chance that the user buys the item less than ``horizon_s`` later.

    Learned every midnight (UTC) from the carts whose outcome is known by then; carts before the first of those are left
    out.  The chance is the share of all these that were bought, times how much more than usual the user's and
    the item's own carts were bought.  Either share counts as if ``weight`` usual carts were added to it, so
    new users and items get the usual chance.  Columns: ``event_id, user_id, item_id, cart_ts, chance``.
    """
    spark = behaviors.sparkSession
    wait = epoch_micros("next_buy_ts") - epoch_micros("ts")
    known = F.floor((epoch_micros("ts") + F.lit(horizon_s * MICROS - 1)) / F.lit(DAY_S * MICROS)) + 1
    path = scratch_path(spark, "carts")
    with_next_purchase(behaviors, "cart").select(
        "event_id", "user_id", "item_id", F.col("ts").alias("cart_ts"), time_bucket("ts", DAY_S).alias("day"), known.alias("known_day"),
        F.coalesce(wait < F.lit(horizon_s * MICROS), F.lit(False)).alias("bought")).write.parquet(path)
    carts = spark.read.parquet(path)
    usual = _ended_before(carts).where(F.col("all_ended") > 0).withColumn("usual", F.col("all_bought") / F.col("all_ended"))

    def against_usual(name: str) -> Column:
        share = (F.col(f"{name}_bought") + weight * F.col("usual")) / (F.col(f"{name}_ended") + weight)
        return F.when(F.col("usual") > 0, share / F.col("usual")).otherwise(0.0)

    chance = F.least(F.lit(1.0), F.col("usual") * against_usual("user_id") * against_usual("item_id"))
    found = carts.join(usual, "day").join(_ended_before(carts, "user_id"), ["user_id", "day"]).join(_ended_before(carts, "item_id"), ["item_id", "day"])
    return found.select("event_id", "user_id", "item_id", "cart_ts", chance.alias("chance"))


# -- query entry points: (spark, base location of the tables) -> DataFrame ---------

def order_timeout_classifier(spark: SparkSession, base: str) -> DataFrame:
    return order_timeout_classifier_of(tables.order_events(spark, base))


def login_attack_detector(spark: SparkSession, base: str) -> DataFrame:
    return login_attack_detector_of(tables.login_events(spark, base))


def item_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    return item_demand_forecast_of(tables.user_behavior(spark, base))


def cart_purchase_chance(spark: SparkSession, base: str) -> DataFrame:
    return cart_purchase_chance_of(tables.user_behavior(spark, base))
