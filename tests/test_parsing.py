"""Text fields against hand-written values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamsight.functions.parsing import parse_integer, parse_log_time
from streamsight.plans import behavior


@pytest.mark.parametrize("text,expected", [
    ("17/05/2015:10:05:03", dt.datetime(2015, 5, 17, 10, 5, 3)),
    ("7/5/2015:1:5:3", dt.datetime(2015, 5, 7, 1, 5, 3)),
    ("17/05/2015:10:05:60", None),
    ("17/05/2015:10:05:03\n", None),
    ("31/02/2015:10:05:03", None),
    ("17/05/2015:24:05:03", None),
    (" 17/05/2015:10:05:03", None),
    ("", None),
    (None, None),
])
def test_log_time(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(F.unix_seconds(parse_log_time(F.col("t")))).first()
    assert row[0] == (None if expected is None else int(expected.replace(tzinfo=dt.timezone.utc).timestamp()))


def test_integers(spark):
    texts = [" 12", "+3\r", "-4", "1.5", "x", "", None, "99999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_integer(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12, 3, -4, None, None, None, None, None]


def test_estimated_visitors_are_close_in_every_row(spark):
    """Made-up views: items 1 to 400 have 10 to 19 viewers each, item 0 has 30,000."""
    spread = spark.range(400).select((F.col("id") + 1).alias("item_id"), F.explode(F.sequence(F.lit(1), 10 + F.col("id") % 10)).alias("user_id"))
    views = spread.select("item_id", (F.col("user_id") * 7919 + F.col("item_id") * 104729).alias("user_id")).unionByName(
        spark.range(30_000).select(F.lit(0).cast("long").alias("item_id"), F.col("id").alias("user_id")))
    found = behavior.approx_item_daily_visitors_of(views.withColumns({"behavior": F.lit("pv"), "ts": F.lit(dt.datetime(2026, 3, 2, 5))}))
    assert found.count() == 401
    assert found.where(F.abs(F.col("approx_visitors") - F.col("views")) > 0.05 * F.col("views")).count() == 0
