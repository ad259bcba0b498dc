"""Erasing what stored tables hold about users who asked for deletion.

Tables are stored in parts by user, so that an erasure rewrites only the parts
of the users it is about.  The rows that stay are first written beside the
table, then the parts are replaced by them.  A run that is interrupted before
that leaves the table as it was; one that is interrupted while parts are
replaced is finished by the next, from the rows written beside the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsight.functions.parsing import parse_integer
from streamsight.session import scratch_path
from streamsight.sources import tables

PARTS = 64
#: The stored tables that hold data of users, and the column that names a row.
TABLES = {"user_behavior": "event_id", "login_events": "event_id", "behavior_lines": "line_id"}


def _user(columns: list[str]) -> Column:
    """Whose row it is.  A raw line belongs to the number before its first comma, even if the rest is malformed."""
    if "user_id" in columns:
        return F.col("user_id").cast("bigint")
    return parse_integer(F.get(F.split("value", ",", 2), 0))


def _part(user: Column) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(PARTS)).cast("int")


class ErasableTable:
    """Rows with a ``user_id``, or raw behavior lines, stored in parts by user below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def store(self, rows: DataFrame) -> None:
        """Begin the table with ``rows``."""
        rows.withColumn("part", _part(_user(rows.columns))).hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.path}/data")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/data")

    def erase(self, users: DataFrame) -> int:
        """Erase all rows of the ``user_id`` values in ``users``; the number of rows erased."""
        self.finish()
        user = F.col("user_id").cast("bigint")
        parts = [r.part for r in users.select(_part(user).alias("part")).distinct().collect()]
        rows = self.read().where(F.col("part").isin(parts))
        gone = users.select(user.alias("_gone")).distinct()
        rest = rows.join(gone, _user(rows.columns) == F.col("_gone"), "left_anti")
        self._stage(rest)
        erased = rows.count() - self._staged().count()
        if erased:
            self._pend(parts)
            self.finish()
        else:
            self._stage(rest.limit(0))
        return erased

    def finish(self) -> None:
        """Replace the parts that an erasure has prepared, if there are any."""
        try:
            parts = {r.part for r in self.spark.read.schema("part int").parquet(f"{self.path}/pending").collect()}
        except AnalysisException:  # nothing was ever erased
            return
        if not parts:
            return
        staged = self._staged()
        left = {r.part for r in staged.select("part").distinct().collect()}
        staged.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{self.path}/data")
        for part in sorted(parts - left):  # all their rows are gone
            staged.drop("part").limit(0).write.mode("overwrite").parquet(f"{self.path}/data/part={part}")
        self._pend([])
        self._stage(staged.limit(0))

    def _staged(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/staged")

    def _stage(self, rows: DataFrame) -> None:
        # ``part`` is a plain column here, so that a stage without rows keeps its columns.
        rows.write.mode("overwrite").parquet(f"{self.path}/staged")

    def _pend(self, parts: list[int]) -> None:
        self.spark.createDataFrame([(p,) for p in parts], "part int").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/pending")


def erase_users(spark: SparkSession, folder: str, users: DataFrame) -> dict[str, int]:
    """Erase the ``user_id`` values in ``users`` from the tables stored in ``folder``; rows erased per table."""
    return {name: ErasableTable(spark, f"{folder}/{name}").erase(users) for name in TABLES}


def user_data_erasure(spark: SparkSession, base: str, users: tuple[int, ...] = (77, 10001, 1000000)) -> DataFrame:
    """What the stored tables hold after ``users`` were erased: ``table_name, id``."""
    folder = scratch_path(spark, "erasable")
    for name in TABLES:
        ErasableTable(spark, f"{folder}/{name}").store(tables.read_table(spark, base, name))
    erase_users(spark, folder, spark.createDataFrame([(u,) for u in users], "user_id long"))
    kept = [ErasableTable(spark, f"{folder}/{name}").read().select(F.lit(name).alias("table_name"), F.col(key).alias("id"))
            for name, key in TABLES.items()]
    return kept[0].unionByName(kept[1]).unionByName(kept[2])


USER_DATA_ERASURE_SQL = r"""
WITH gone AS (SELECT unnest([77, 10001, 1000000]) AS user_id)
SELECT 'user_behavior' AS table_name, event_id AS id FROM user_behavior WHERE user_id NOT IN (FROM gone)
UNION ALL SELECT 'login_events', event_id FROM login_events WHERE user_id NOT IN (FROM gone)
UNION ALL SELECT 'behavior_lines', line_id FROM behavior_lines
WHERE value IS NULL OR NOT regexp_full_match(split_part(value, ',', 1), '[ \t\r\n]*\+?0*(77|10001|1000000)[ \t\r\n]*')
"""
