"""Running the analyses as Structured Streaming queries over landed tables or topics.

* ``table_stream`` reads a table's Parquet files as a stream, and
  ``text_file_stream`` plain text files.  With the Kafka connector on the class
  path ``topic_stream`` reads a topic; ``folder_topic_stream`` reads a folder of
  Parquet files that stands in for one.
* Every job writes through ``foreachBatch`` into one folder per micro-batch id,
  written in overwrite mode.  A micro-batch that is replayed after a failure
  rewrites its own folder with the same rows, so a restart from the checkpoint
  gives neither loss nor repeats.
* Bounded input is closed with a heartbeat: after the input is drained, the
  job drops one row with a far-future time into a side folder that the stream
  also reads.  That row moves the watermark past every open window and
  deadline, so they all fire, and no filter lets it into a result.  Filters
  placed after the watermark refer to the time column, so the optimizer keeps
  them above the watermark and the heartbeat still reaches it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streamsight.session import scratch_path
from streamsight.sources.tables import table_path

# Far-future time carried by the closing heartbeat row.
HEARTBEAT_TS = dt.datetime(9999, 1, 1)


@dataclass
class StreamRun:
    """Where a streaming job wrote, and what it reported while running."""

    outputs: dict[str, str]
    checkpoint: str
    dropped_late_rows: int = 0
    batches: int = 0
    progress: list[dict] = field(default_factory=list)
    #: The running query of a job that goes on for good: wait for it, ask it for progress or stop it.
    query: StreamingQuery | None = None

    def read(self, spark: SparkSession, name: str = "main") -> DataFrame:
        """The rows a job appended to output ``name``, without the batch folder column."""
        return spark.read.parquet(self.outputs[name]).drop("batch")


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that Spark itself would read it from."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def table_stream(spark: SparkSession, base: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``base``.

    A table stored as a folder is streamed file by file; a table stored as one
    file is picked out of ``base`` by name.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def folder_topic_stream(spark: SparkSession, path: str, schema: StructType, position: str, starting: str = "latest",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder of Parquet files that stands in for a message topic, from its first record or, with
    ``starting='latest'``, from what arrives after the first start.

    ``position`` is a folder that belongs to the job, like its checkpoint: the first start notes there which files the
    topic has, and later starts read it, so records that arrive while the job is down aren't taken for old ones."""
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if starting == "earliest":
        return reader.parquet(path)
    file = F.col("_metadata.file_path").alias("file")
    if not _exists(spark, f"{position}/_SUCCESS"):
        spark.read.schema(schema).parquet(path).select(file).distinct().write.mode("overwrite").parquet(position)
    old = spark.read.schema("file string").parquet(position)
    return reader.parquet(path).select("*", file).join(old, "file", "left_anti").drop("file")


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines (``value``) of the plain UTF-8 text files in ``folder``, each file once.  Only line feeds end a line."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """String values of a Kafka topic: ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``.

    Needs the Spark Kafka connector on the class path.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("value").cast("string").alias("value"), "topic", "partition", "offset", "timestamp")


def with_heartbeat(spark: SparkSession, stream: DataFrame, schema: StructType, folder: str) -> DataFrame:
    """``stream`` plus the rows of the job's heartbeat folder (empty until the input is closed)."""
    # An empty Parquet write creates the folder on any file system.
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    beats = spark.readStream.schema(schema).parquet(folder)
    return stream.unionByName(beats)


def write_heartbeat(spark: SparkSession, schema: StructType, folder: str, ts_col: str = "ts") -> None:
    """Drop one row with only ``ts_col`` set, far in the future, into ``folder``."""
    row = tuple(HEARTBEAT_TS if f.name == ts_col else None for f in schema.fields)
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)


def after_watermark(ts: str, condition: Column) -> Column:
    """``condition`` as one predicate that also refers to ``ts``, so it is not
    pushed below the watermark (where it would hide the heartbeat)."""
    return F.when(F.col(ts).isNotNull(), condition).otherwise(F.lit(False))


def batch_writer(folders: dict[str, str],
                 transform: Callable[[DataFrame], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each named result of ``transform`` to
    ``<folder>/batch=<id>`` in overwrite mode (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, frame in transform(batch).items():
                frame.write.mode("overwrite").parquet(f"{folders[name]}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def run_job(spark: SparkSession, build: Callable[[], DataFrame], outputs: dict[str, str], checkpoint: str,
            transform: Callable[[DataFrame], dict[str, DataFrame]] | None, heartbeat: tuple[StructType, str] | None = None,
            close: bool = False, every: str | None = None,
            write: Callable[[DataFrame, int], None] | None = None) -> StreamRun:
    """Write the stream that ``build`` gives to ``outputs``, each micro-batch through ``transform`` or by ``write``.

    By default the job drains its input and ends; with ``close`` it then adds the ``heartbeat`` row (schema and
    folder) and drains again, so that every open window and deadline fires.  With ``every``, such as '1 minute', it
    goes on for good, starts a micro-batch that often, and is returned at once with its running ``query``."""
    def start() -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (build().writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                .foreachBatch(write or batch_writer(outputs, transform)).trigger(**trigger).start())

    if every:
        return StreamRun(outputs, checkpoint, query=start())
    progress: list[dict] = []
    for closing in [False, True] if close and heartbeat else [False]:
        if closing:
            write_heartbeat(spark, *heartbeat)
        query = start()
        query.awaitTermination()
        progress.extend(query.recentProgress)
    return StreamRun(outputs, checkpoint, dropped_rows(progress), len(progress), progress)


def dropped_rows(progress: list[dict]) -> int:
    """Rows the stateful operators left out as late, summed over all progress reports."""
    total = 0
    for p in progress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


def new_run(spark: SparkSession, kind: str, outputs: list[str],
            folder: str | None = None) -> tuple[str, dict[str, str], str]:
    """Folders of a job: ``(root, outputs, heartbeat folder)``, below ``folder`` or else a fresh one.

    Checkpoint and outputs always lie together, so a job started again with its
    folder goes on where it stopped and can't meet another run's output."""
    root = folder.rstrip("/") if folder else scratch_path(spark, kind)
    return root, {name: f"{root}/{name}" for name in outputs}, f"{root}/heartbeat"
