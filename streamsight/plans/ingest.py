"""Ingest jobs: raw behavior lines and access-log lines to typed tables.

Each job parses by fixed position with built-in expressions, attaches the
first reason a line is malformed, and either drops malformed lines (returning
them separately as a quarantine) or stops the job on the first one.  The same
functions serve batch tables and streams, since they are plain projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.functions.parsing import (
    computed_once,
    epoch_to_time,
    field,
    parse_integer,
    parse_log_time,
    split_fields,
)
from streamsight.sources import tables

BEHAVIOR_COLUMNS = ["line_id", "user_id", "item_id", "category_id", "behavior", "ts"]
REQUEST_COLUMNS = ["line_id", "ip", "user_id", "ts", "method", "url"]
REJECT_COLUMNS = ["line_id", "source", "value", "reason"]


def parse_behavior_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``user,item,category,behavior,epoch_seconds`` lines by position.

    Adds the typed columns and ``reason``: null for an accepted line, else the
    first of ``null_value``, ``too_few_fields``, ``bad_number``,
    ``time_out_of_range``.  Later fields are ignored; a header is a bad number.
    """
    split = computed_once(lines, "_fields", split_fields(value, ","))
    fields = F.col("_fields")
    numbers = [parse_integer(field(fields, i), kind).alias(name) for i, kind, name in (
        (0, "bigint", "user_id"), (1, "bigint", "item_id"), (2, "int", "category_id"), (4, "bigint", "seconds"))]
    typed = computed_once(split, "_numbers", F.struct(*numbers))
    user, item, cat, seconds = (F.col("_numbers")[n] for n in ("user_id", "item_id", "category_id", "seconds"))
    ts = epoch_to_time(seconds)
    reason = (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(F.size(fields) < 5, F.lit("too_few_fields"))
        .when(user.isNull() | item.isNull() | cat.isNull() | seconds.isNull(), F.lit("bad_number"))
        .when(ts.isNull(), F.lit("time_out_of_range"))
    )
    return typed.select(
        *lines.columns,
        user.alias("user_id"),
        item.alias("item_id"),
        cat.alias("category_id"),
        field(fields, 3).alias("behavior"),
        ts.alias("ts"),
        reason.alias("reason"),
    )


def parse_access_lines(lines: DataFrame, value: str = "value", tz: str = "UTC") -> DataFrame:
    """Parse ``ip - user d/M/yyyy:H:m:s zone METHOD url`` lines split on single spaces.

    Adds ``ip, user_id, ts, method, url`` and ``reason`` (null, ``too_few_fields``
    or ``bad_time``).  Fields 1, 4 and any after 6 are ignored.
    """
    split = computed_once(lines, "_fields", split_fields(value, " "))
    fields = F.col("_fields")
    timed = computed_once(split, "_ts", parse_log_time(field(fields, 3), tz))
    ts = F.col("_ts")
    reason = (
        F.when(F.col(value).isNull() | (F.size(fields) < 7), F.lit("too_few_fields"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    return timed.select(
        *lines.columns,
        field(fields, 0).alias("ip"),
        field(fields, 2).alias("user_id"),
        ts.alias("ts"),
        field(fields, 5).alias("method"),
        field(fields, 6).alias("url"),
        reason.alias("reason"),
    )


def accepted(parsed: DataFrame, columns: list[str], on_error: str = "drop") -> DataFrame:
    """The lines that parse.  With ``on_error='fail'`` the job that reads them stops at the first malformed one; the
    check is part of the same pass over the input, so it serves streams as well."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    good = F.col("reason").isNull()
    if on_error == "fail":
        fault = F.concat(F.lit("line "), F.col("line_id").cast("string"), F.lit(" is malformed: "), F.col("reason"))
        good = F.when(good, F.lit(True)).otherwise(F.raise_error(fault).cast("boolean"))
    return parsed.where(good).select(*columns)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def ingest_behaviors(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed behavior events from raw lines: ``line_id, user_id, item_id, category_id, behavior, ts``."""
    return accepted(parse_behavior_lines(lines), BEHAVIOR_COLUMNS, on_error)


def ingest_requests(lines: DataFrame, tz: str = "UTC", on_error: str = "drop") -> DataFrame:
    """Typed requests from access lines: ``line_id, ip, user_id, ts, method, url``."""
    return accepted(parse_access_lines(lines, tz=tz), REQUEST_COLUMNS, on_error)


def behavior_rejects(lines: DataFrame) -> DataFrame:
    return rejected(parse_behavior_lines(lines))


def access_rejects(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    return rejected(parse_access_lines(lines, tz=tz))


def source_quality(behavior_lines: DataFrame, access_lines: DataFrame) -> DataFrame:
    """Lines read, accepted and rejected per input and source, with counts per reason."""
    parsed = (
        parse_behavior_lines(behavior_lines).select(F.lit("behavior_lines").alias("input"), "source", "reason")
        .unionByName(parse_access_lines(access_lines).select(F.lit("access_log").alias("input"), "source", "reason"))
    )
    per_reason = parsed.groupBy("input", "source", "reason").agg(F.count(F.lit(1)).alias("n"))
    rejected_entry = F.when(F.col("reason").isNotNull(), F.struct(F.col("reason").alias("k"), F.col("n").alias("v")))
    summary = per_reason.groupBy("input", "source").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(0)).alias("accepted"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(0)).alias("rejected"),
        F.collect_list(rejected_entry).alias("_entries"),
    )
    return summary.select(
        "input", "source",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("accepted").cast("bigint").alias("accepted"),
        F.col("rejected").cast("bigint").alias("rejected"),
        F.map_from_entries(F.col("_entries")).alias("reasons"),
    )


# Query entry points: (spark, base location of the tables) -> DataFrame.

def ingest_behavior_lines(spark: SparkSession, base: str, on_error: str = "drop") -> DataFrame:
    return ingest_behaviors(tables.behavior_lines(spark, base), on_error)


def behavior_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return behavior_rejects(tables.behavior_lines(spark, base))


def ingest_access_log(spark: SparkSession, base: str, tz: str = "UTC", on_error: str = "drop") -> DataFrame:
    return ingest_requests(tables.access_log(spark, base), tz, on_error)


def access_log_rejects(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    return access_rejects(tables.access_log(spark, base), tz)


def raw_source_quality(spark: SparkSession, base: str) -> DataFrame:
    return source_quality(tables.behavior_lines(spark, base), tables.access_log(spark, base))
