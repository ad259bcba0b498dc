"""Items that the same users buy, for bundles and product pages.

A user who bought k items has k * (k - 1) / 2 pairs of them.  That is little for
most users, but a reseller or a crawler would swamp all others.  Pairs are
therefore listed for short baskets only; long baskets are asked for the pairs
that matter, which are those that some other user has too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.session import scratch_path
from streamsight.sources import tables

#: Items in a basket whose pairs are all listed.
SHORT_BASKET = 200
#: Tasks that a long basket is dealt over.
PARTS = 32


def _pairs_of_short(baskets: DataFrame) -> DataFrame:
    """``item_id, other_item_id, n``: in how many baskets two items are together."""
    whole = baskets.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    first = whole.select("items", F.posexplode("items").alias("place", "item_id"))
    pairs = first.select("item_id", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("other_item_id"))
    return pairs.groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("n"))


def _pairs_of_long(baskets: DataFrame) -> DataFrame:
    """The same for long baskets, of items that at least two of them hold; any other pair is in one of them at most."""
    common = baskets.where(F.col("long_buyers") > 1).select("user_id", "item_id")
    left = common.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(PARTS)))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    right = common.select("user_id", F.col("item_id").alias("other_item_id"), parts.alias("part"))
    pairs = left.join(right, ["user_id", "part"]).where(F.col("item_id") < F.col("other_item_id"))
    return pairs.groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("n"))


def _also_in_long(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Those of ``pairs`` that are in a long basket too, where one of the items is in no other long basket.

    That item names the only basket to look into, so each pair is looked up once."""
    only = baskets.where(F.col("long_buyers") == 1).select("user_id", "item_id")
    by_first = pairs.join(only, "item_id").join(baskets.select("user_id", F.col("item_id").alias("other_item_id")), ["user_id", "other_item_id"])
    by_other = pairs.join(only.withColumnRenamed("item_id", "other_item_id"), "other_item_id").join(
        baskets.where(F.col("long_buyers") > 1).select("user_id", "item_id"), ["user_id", "item_id"])
    one = F.lit(1).cast("long").alias("n")
    return by_first.select("item_id", "other_item_id", one).unionAll(by_other.select("item_id", "other_item_id", one))


def items_bought_together_of(behaviors: DataFrame, short_basket: int = SHORT_BASKET) -> DataFrame:
    """Pairs of items with at least two buyers in common, each pair once with the smaller id first.

    Columns: ``item_id, other_item_id, item_buyers, other_buyers, shared_buyers, lift``.  The lift is how many times
    more buyers the items share than if purchases were independent.  Buying an item again changes nothing.
    ``short_basket`` affects only how the work is dealt, not the result.
    """
    spark = behaviors.sparkSession
    folder = scratch_path(spark, "baskets")
    behaviors.where(F.col("behavior") == "buy").select("user_id", "item_id").distinct().write.parquet(f"{folder}/bought")
    bought = spark.read.parquet(f"{folder}/bought")
    everyone = bought.select(F.count_distinct("user_id")).first()[0]
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_buyers")).where(F.col("item_buyers") > 1)

    shared = bought.join(buyers, "item_id", "left_semi")
    size = shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    long = shared.join(size.where(F.col("size") > short_basket), "user_id", "left_semi")
    long = long.join(long.groupBy("item_id").agg(F.count(F.lit(1)).alias("long_buyers")), "item_id")
    long.write.parquet(f"{folder}/long")
    long = spark.read.parquet(f"{folder}/long")
    _pairs_of_short(shared.join(size.where(F.col("size") <= short_basket), "user_id", "left_semi")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    counted = pairs.unionAll(_pairs_of_long(long)).unionAll(_also_in_long(pairs, long))
    together = counted.groupBy("item_id", "other_item_id").agg(F.sum("n").alias("shared_buyers")).where(F.col("shared_buyers") > 1)
    others = buyers.select(F.col("item_id").alias("other_item_id"), F.col("item_buyers").alias("other_buyers"))
    lift = F.col("shared_buyers") * F.lit(float(everyone)) / (F.col("item_buyers").cast("double") * F.col("other_buyers"))
    return together.join(buyers, "item_id").join(others, "other_item_id").select(
        "item_id", "other_item_id", "item_buyers", "other_buyers", "shared_buyers", lift.alias("lift"))


def items_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return items_bought_together_of(tables.user_behavior(spark, base))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
together AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY ALL HAVING count(*) > 1)
SELECT t.item_id, other_item_id, x.n AS item_buyers, y.n AS other_buyers, shared_buyers,
       shared_buyers * (SELECT count(DISTINCT user_id) FROM bought)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM together t JOIN buyers x ON x.item_id = t.item_id JOIN buyers y ON y.item_id = other_item_id
"""
