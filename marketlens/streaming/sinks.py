"""File-backed topics and idempotent micro-batch sinks.

A topic is a folder of Parquet files read with ``readStream`` (a Kafka topic
where one is deployed), written by Spark's exactly-once file sink. Micro-batch
outputs of ``foreachBatch`` steps are written under
``<sink>/batch_id=<n>/attempt=<id>``; nothing is ever deleted, a retried batch
adds a new attempt, and readers take the latest committed attempt of each
batch, so a retry adds nothing, and fold the batches into the current state.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streams in RocksDB, where each micro-batch saves its changes only, not whole state files."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def keep_state_in_memory(spark: SparkSession) -> None:
    """Keep the state of streams in the executors' memory, each micro-batch saving its changes to the checkpoint.

    For steps whose state soon expires. RocksDB takes far longer to open and save its stores, of which a join has several
    in every partition. A stream that has begun keeps the kind of store it began with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")


def read_topic(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A folder of Parquet files as a stream; each trigger takes all files that are new.

    The files of one trigger are read side by side, so a step that needs its rows in order sorts them by a column.
    """
    return spark.readStream.schema(schema).parquet(path)


def write_batch(df: DataFrame, batch_id: int, sink: str, partition_by: list[str] | None = None) -> str:
    """Store one micro-batch's rows under its batch id, in a folder of its own for this attempt.

    Nothing is deleted: a retried batch writes a new attempt folder and
    readers take, per batch, the latest attempt whose commit finished.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{sink}/batch_id={batch_id}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    return path


def batch_of(path: str) -> int:
    """The batch id of an attempt's folder."""
    return int(path.rsplit("/batch_id=", 1)[1].split("/", 1)[0])


def committed_attempts(spark: SparkSession, sink: str, after: int | None = None, before: int | None = None) -> list[str]:
    """For each batch id under ``sink``, the folder of its latest committed attempt.

    ``after`` and ``before`` leave out batches up to the one and from the other on, which are then not listed.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(sink)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chosen = []
    if not fs.exists(root):
        return chosen
    for b in fs.listStatus(root):
        if not (b.isDirectory() and b.getPath().getName().startswith("batch_id=")):
            continue
        number = batch_of(b.getPath().toString())
        if (after is not None and number <= after) or (before is not None and number >= before):
            continue
        done = sorted(a.getPath().toString() for a in fs.listStatus(b.getPath())
                      if a.isDirectory() and a.getPath().getName().startswith("attempt=")
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if done:
            chosen.append(done[-1])
    return chosen


def read_batches(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """The rows of every micro-batch (latest committed attempt each), with ``batch_id``.

    A ``schema`` is needed only where all micro-batches may be empty and rows are stored in partitions.
    """
    paths = committed_attempts(spark, sink)
    if not paths:
        raise FileNotFoundError(f"no committed micro-batch under {sink}")
    reader = spark.read.option("basePath", sink)
    return (reader.schema(f"{schema}, batch_id int, attempt string") if schema else reader).parquet(*paths).drop("attempt")


def read_state(spark: SparkSession, changes: str, snapshots: str, before: int | None = None) -> DataFrame | None:
    """Keyed state as of a batch: the latest snapshot and the changes that batches stored after it.

    ``before`` gives the state that batch started from, also when it is run again. None if nothing is stored.
    """
    kept = max(committed_attempts(spark, snapshots, before=before), key=batch_of, default=None)
    paths = committed_attempts(spark, changes, after=None if kept is None else batch_of(kept), before=before)
    paths += [] if kept is None else [kept]
    return spark.read.parquet(*paths) if paths else None


def publish_stream(df: DataFrame, topic: str, checkpoint: str, partition_by: list[str] | None = None,
                   only_with_data: bool = False):
    """Publish a stream to a file-backed topic with Spark's exactly-once file sink.

    Each micro-batch's files are committed together in the topic's log, so a
    downstream stream never sees part of a batch, nor a retried batch twice.
    """
    w = df.writeStream.outputMode("append").format("parquet").option("path", topic)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return run_available(w, checkpoint, only_with_data=only_with_data)


def fold_latest(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value each key had in the latest batch that emitted it (an upsert log folded)."""
    last = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return last.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_available(writer, checkpoint: str, timeout_s: float | None = None, one_stateful_step: bool = False,
                  only_with_data: bool = False):
    """Start a stream that processes everything available, then wait for it to stop.

    With several stateful steps Spark applies a new watermark to late rows one micro-batch later, so that an earlier
    step's rows still reach the next one. A query with ``one_stateful_step`` needs no such grace.

    Spark ends with a micro-batch without rows if the watermark has moved. A query whose old state yields no rows does
    as well ``only_with_data``: the next rows then clear that state.

    A new stream deals its state into one part for each core at most. Every stateful step opens and saves stores for each
    part in every micro-batch, however few rows it has, and streams do not join small parts as other queries do.
    """
    spark = SparkSession.getActiveSession()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {"spark.sql.shuffle.partitions": str(min(parts, spark.sparkContext.defaultParallelism))}
    if one_stateful_step:
        settings["spark.sql.streaming.statefulOperator.allowMultiple"] = "false"
    if only_with_data:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q
