"""Reading the landed tables.

Tables are Parquet, one folder (or file) per table under a base location:
``{base}/{name}.parquet``.  Reads are lazy, so the projection and filters of
the job that uses a table reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamsight.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def user_behavior(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_behavior")


def behavior_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "behavior_lines")


def access_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_log")


def login_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "login_events")


def order_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_events")


def events_from_rows(spark: SparkSession, rows: Sequence[Sequence], schema, seq_col: str = "seq") -> DataFrame:
    """Turn a literal list of events into a typed DataFrame.

    The list position becomes ``seq_col``, the tie-break between equal times,
    because a DataFrame has no arrival order of its own.
    """
    from pyspark.sql.types import LongType, StructField, StructType

    full = StructType(list(schema.fields) + [StructField(seq_col, LongType(), False)])
    return spark.createDataFrame([tuple(r) + (i,) for i, r in enumerate(rows)], full)
