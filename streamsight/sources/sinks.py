"""Writing results: Parquet tables, optionally partitioned, and two-way splits.

Writes are plain DataFrame writes, so each executor writes its own partitions
and a lost task is simply retried; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``.

    With ``partition_by`` and ``mode='overwrite'`` only the partitions present
    in ``df`` are replaced (dynamic partition overwrite), so a re-run for some
    days leaves the other days in place.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_split(df: DataFrame, condition, main_path: str, side_path: str, mode: str = "overwrite") -> None:
    """Rows meeting ``condition`` to ``main_path``, the others to ``side_path``.

    The input is persisted for the two writes so it is computed once.
    """
    df = df.persist()
    try:
        df.where(condition).write.mode(mode).parquet(main_path)
        df.where(~condition | condition.isNull()).write.mode(mode).parquet(side_path)
    finally:
        df.unpersist()


def write_reports(reports: DataFrame, path: str, time: str = "window_end", text: str = "report") -> None:
    """Write one block of ``text`` per row as UTF-8 text files, in order of ``time`` within and across files."""
    # A text file ends each row with a line feed, which the blocks have already.
    block = F.regexp_replace(text, r"\n\z", "")
    reports.orderBy(time).select(block).write.mode("overwrite").text(path)


def with_day(df: DataFrame, ts: str, name: str = "day") -> DataFrame:
    """Add the UTC day of ``ts`` for partitioning by day."""
    from streamsight.functions.timefmt import utc_day

    return df.withColumn(name, utc_day(F.col(ts)))
