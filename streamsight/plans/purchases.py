"""Buyers by how recently and how often they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamsight.functions.timefmt import time_bucket
from streamsight.sources import tables

SCORES = 5


def _lower_rows(df: DataFrame, value: str, bucket: Column) -> DataFrame:
    """``value`` and ``_lower``, the number of rows of ``df`` below it.

    Rows are counted per value, and values are added up within a ``bucket`` that grows with them,
    so only the totals of the buckets are ever put in one order.
    """
    per_value = df.groupBy(bucket.alias("_bucket"), value).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_value.groupBy("_bucket").agg(F.sum("_n").alias("_all")).select("_bucket", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("_n").over(within), F.lit(0)) + F.col("_start")
    return per_value.join(starts, "_bucket").select(value, lower.alias("_lower"))


def buyer_scores_of(behaviors: DataFrame, scores: int = SCORES) -> DataFrame:
    """Each user with a purchase: the last one's time, their number, and a score from 1 to ``scores`` for either.

    A score tells how large a share of all buyers bought less recently, or less often; equal buyers have equal scores.
    Rows sharing an ``event_id`` are one purchase.
    """
    bought = behaviors.where(F.col("behavior") == "buy").select("event_id", "user_id", "ts").distinct()
    buyers = bought.groupBy("user_id").agg(F.max("ts").alias("last_buy_ts"), F.count(F.lit(1)).alias("purchases"))
    everyone = buyers.select(F.count(F.lit(1))).scalar()

    def score(lower: str) -> Column:
        return (F.floor(F.lit(scores) * F.col(lower) / everyone) + 1).cast("int")

    recency = _lower_rows(buyers, "last_buy_ts", time_bucket("last_buy_ts", 3600)).withColumnRenamed("_lower", "_earlier")
    frequency = _lower_rows(buyers, "purchases", F.floor(F.log2("purchases"))).withColumnRenamed("_lower", "_fewer")
    return buyers.join(recency, "last_buy_ts").join(frequency, "purchases").select(
        "user_id", "last_buy_ts", "purchases", score("_earlier").alias("recency_score"), score("_fewer").alias("frequency_score"))


def buyer_scores(spark: SparkSession, base: str) -> DataFrame:
    return buyer_scores_of(tables.user_behavior(spark, base))


BUYER_SCORES_SQL = """
WITH bought AS (SELECT DISTINCT event_id, user_id, ts FROM user_behavior WHERE behavior = 'buy'),
buyers AS (SELECT user_id, max(ts) AS last_buy_ts, count(*) AS purchases FROM bought GROUP BY user_id)
SELECT user_id, last_buy_ts, purchases,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_buy_ts) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INT) AS frequency_score
FROM buyers
"""
