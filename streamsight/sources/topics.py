"""Publishing raw lines as keyless string records on a message topic.

Lines are published unparsed.  A source is cut into ranges of ``line_id``; the
records of a range go to one topic partition in ``line_id`` order.  So a source
of any size is written by many tasks, with no single loader.  Without a Kafka connector the topic is a folder of Parquet
files (``line_id, source, value``) that the streaming jobs read back as a
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


LINES_PER_RANGE = 100_000


def _range() -> list:
    return [F.col("source"), F.floor(F.col("line_id") / F.lit(LINES_PER_RANGE))]


def _ordered(lines: DataFrame, partitions: int | None) -> DataFrame:
    kept = lines.where(F.col("value").isNotNull())
    spread = kept.repartition(partitions, *_range()) if partitions else kept.repartition(*_range())
    return spread.sortWithinPartitions("source", "line_id")


def publish_lines(lines: DataFrame, target: str | None = None, servers: str | None = None,
                  topic: str | None = None, partitions: int | None = None) -> int:
    """Publish every non-null ``value`` of ``lines``; returns the number of records written.

    With ``servers`` and ``topic`` the records go to Kafka, value as UTF-8
    bytes, key null, partition chosen by source and range.  Otherwise they are appended
    to the folder ``target``.
    """
    observed = Observation("published")
    ordered = _ordered(lines, partitions).observe(observed, F.count(F.lit(1)).alias("records"))
    if servers and topic:
        if not partitions:
            raise ValueError("partitions (the topic's partition count) is needed to keep the lines of a range together")
        records = ordered.select(
            F.encode("value", "UTF-8").alias("value"),
            F.pmod(F.xxhash64(*_range()), F.lit(partitions)).cast("int").alias("partition"))
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    elif target:
        ordered.select("line_id", "source", "value").write.mode("append").parquet(target)
    else:
        raise ValueError("give a target folder, or servers and topic")
    return int(observed.get["records"])
