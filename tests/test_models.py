"""Learned scores: well-formed outputs and held-out accuracy against simple baselines."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from streamsight.plans import journeys, models, orders
from streamsight.schemas import USER_BEHAVIOR


def test_timeout_classifier_scores_every_creation(spark, small_dir):
    scored = models.order_timeout_classifier(spark, small_dir)
    outcomes = orders.order_payment_status(spark, small_dir)
    assert scored.count() == outcomes.count()
    bad = scored.where((F.col("timeout_probability") < 0) | (F.col("timeout_probability") > 1)).count()
    assert bad == 0


def test_timeout_classifier_not_worse_than_base_rate_on_held_out(spark, data_root):
    scored = models.order_timeout_classifier(spark, os.path.join(data_root, "sf0.01"))
    train_rate = scored.where("split = 'train'").agg(F.avg("timed_out")).first()[0]
    test = scored.where("split = 'test'")
    p = F.least(F.greatest(F.col("timeout_probability"), F.lit(1e-9)), F.lit(1 - 1e-9))
    loss = -(F.col("timed_out") * F.log(p) + (1 - F.col("timed_out")) * F.log(1 - p))
    model_loss = test.agg(F.avg(loss)).first()[0]
    y = F.col("timed_out")
    base = -(y * math.log(train_rate) + (1 - y) * math.log(1 - train_rate))
    base_loss = test.agg(F.avg(base)).first()[0]
    assert model_loss <= base_loss * 1.05


def test_attack_detector_one_row_per_account_hour(spark, odd_dir):
    scored = models.login_attack_detector(spark, odd_dir)
    assert scored.count() == scored.select("user_id", "hour_start").distinct().count()
    assert scored.where(F.col("is_attack") != (F.col("score") >= 6.0)).count() == 0
    # The account under steady attack stands out in some hour.
    assert scored.where("is_attack").count() > 0


def test_demand_forecast_beats_zero_on_held_out_hours(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    behaviors = spark.read.parquet(os.path.join(base, "user_behavior.parquet"))
    cut = behaviors.agg(F.max("ts")).first()[0].replace(minute=0, second=0, microsecond=0)
    held_start = F.lit(cut) - F.expr("INTERVAL 6 HOURS")
    history = behaviors.where(F.col("ts") < held_start)
    forecast = models.item_demand_forecast_of(history, horizon_h=6)
    actual = (behaviors.where((F.col("ts") >= held_start) & (F.col("ts") < F.lit(cut)) & (F.col("behavior") == "pv"))
              .groupBy("item_id", F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("views")))
    # The forecast labels each hour by its end; actual hours by their start.
    hour_start = F.col("forecast_hour") - F.expr("INTERVAL 1 HOUR")
    joined = forecast.select("item_id", hour_start.alias("hour"), "forecast_views").join(
        actual, ["item_id", "hour"], "left").fillna({"views": 0})
    last = history.where((F.col("behavior") == "pv") & (F.col("ts") >= held_start - F.expr("INTERVAL 1 HOUR"))).groupBy("item_id").agg(F.count(F.lit(1)).alias("last"))
    squares = joined.join(last, "item_id", "left").fillna({"last": 0}).agg(
        F.avg((F.col("forecast_views") - F.col("views")) ** 2), F.avg((F.col("last") - F.col("views")) ** 2)).first()
    assert squares[0] < squares[1]  # over all viewed items, better than "as in the last hour"
    popular = forecast.select("item_id", "total_views").distinct().orderBy(F.desc("total_views"), "item_id").limit(100)
    joined = joined.join(popular, "item_id")
    errors = joined.agg(F.avg(F.abs(F.col("forecast_views") - F.col("views"))).alias("model"),
                        F.avg(F.col("views")).alias("zero")).first()
    assert joined.count() > 0
    assert errors["model"] < errors["zero"]
    viewed = history.where("behavior = 'pv'").select("item_id").distinct().count()
    assert forecast.count() == 6 * viewed


def test_steady_attack_is_flagged_in_most_hours(spark):
    """Made-up sign-ins: account 1 fails 30 times in every hour, accounts 2 to 40 fail at most once."""
    start = dt.datetime(2026, 3, 2)
    rows = [(1, f"10.0.0.{k % 7}", "fail", start + dt.timedelta(hours=h, minutes=k)) for h in range(24) for k in range(30)]
    rows += [(u, f"10.1.0.{u}", "fail" if (u + h) % 5 == 0 else "success", start + dt.timedelta(hours=h, minutes=u)) for h in range(24) for u in range(2, 41)]
    events = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "event_id long, user_id long, ip string, event_type string, ts timestamp")
    flagged = {r[0]: r[1] for r in models.login_attack_detector_of(events).where("is_attack").groupBy("user_id").count().collect()}
    assert set(flagged) == {1} and flagged[1] == 24


def test_cart_chances_beat_the_usual_share(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    left = journeys.cart_abandonment(spark, base).select("event_id", F.lit(0).alias("bought"))
    found = models.cart_purchase_chance(spark, base).join(left, "event_id", "left").fillna({"bought": 1}).toPandas()
    assert found.event_id.is_unique and found.chance.between(0, 1).all()
    carts = spark.read.parquet(os.path.join(base, "user_behavior.parquet")).where("behavior = 'cart'").dropDuplicates(["event_id"])
    carts = carts.join(left, "event_id", "left").fillna({"bought": 1}).toPandas()
    day = found.cart_ts.dt.floor("D")
    usual = day.map({d: carts.bought[carts.ts <= d - dt.timedelta(days=1)].mean() for d in day.unique()})
    assert len(found) == sum((carts.ts.dt.floor("D") >= day.min()))
    assert ((found.chance - found.bought) ** 2).mean() < ((usual - found.bought) ** 2).mean()


def test_cart_chances_do_not_look_ahead(spark):
    """Made-up carts of two users and two items over four days; user 1 buys what they put in the cart, user 2 doesn't."""
    start, rows = dt.datetime(2026, 3, 2), []
    for day in range(4):
        for user in (1, 2):
            for item in (5, 6):
                at = start + dt.timedelta(days=day, minutes=10 * user + item)
                rows += [(user, item, 1, "cart", at)] + [(user, item, 1, "buy", at + dt.timedelta(minutes=1))] * (user == 1)
    events = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], USER_BEHAVIOR)
    chances = {r.event_id: (r.user_id, r.cart_ts, r.chance) for r in models.cart_purchase_chance_of(events, weight=2.0).collect()}
    assert min(c[1] for c in chances.values()) >= start + dt.timedelta(days=2)
    # On the third day 2 of 4 known carts were bought: both of user 1, none of user 2, one of each item.
    third = {(u, round(c, 9)) for u, t, c in chances.values() if t < start + dt.timedelta(days=3)}
    assert third == {(1, 0.75), (2, 0.25)}
    before = models.cart_purchase_chance_of(events.where(F.col("ts") < start + dt.timedelta(days=3)), weight=2.0).collect()
    assert before and all(math.isclose(chances[r.event_id][2], r.chance) for r in before)
    assert models.cart_purchase_chance_of(events.limit(0)).count() == 0
