"""Enrich streamed order lines with dimension values as stored when their block of the change log ran.

The log is cut into blocks of a fixed number of positions. All dimension changes of a block apply before its lines are
enriched, however the stream's triggers cut the log: lines of the newest block wait until a later block begins.

The dimensions are versioned state. Each micro-batch stores only the changes that it brought, and every so often a
snapshot with the latest change of each key, so a batch reads one snapshot and a bounded number of changes. Everything
is stored under the batch id, and a batch reads only what earlier batches stored; run again, it gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import warehouse as wh
from marketlens.streaming import sinks

DIMENSIONS = ["sku_info", "base_trademark", "base_category3"]
LINE_COLUMNS = ["detail_id", "sku_id", "sku_name_then", "price_then", "tm_id", "tm_name_then", "category3_id",
                "category3_name_then"]


def _latest_changes(changes: DataFrame) -> DataFrame:
    """The latest change of each dimension key, in the form of routed changes."""
    latest = wh.current_dimensions(changes, DIMENSIONS)
    return latest.select("seq", F.concat(F.lit("ods_"), "dim_table").alias("out_topic"),
                         F.when(F.col("deleted"), "delete").otherwise("update").alias("op"), "data")


def _waiting_lines(spark: SparkSession, waiting: str, before: int | None = None) -> DataFrame | None:
    """The lines whose block was still open after the last batch, or after the last one before batch ``before``."""
    last = max(sinks.committed_attempts(spark, waiting, before=before), key=sinks.batch_of, default=None)
    return None if last is None else spark.read.parquet(last)


def start_dimension_enrichment(changes_stream: DataFrame, base: str, checkpoint: str, block_size: int = 1000,
                               snapshot_every: int = 16):
    """Run the enrichment over all available changes (``seq, topic, value``), which arrive in log order."""
    spark = changes_stream.sparkSession
    state, snapshots, waiting, lines_sink = (f"{base}/{x}" for x in ("changes", "snapshots", "waiting", "lines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = wh.route_maxwell(batch, ["order_detail"], DIMENSIONS).persist()
        changes = spark.read.parquet(sinks.write_batch(
            routed.where(F.col("out_topic") != "ods_order_detail").select("seq", "out_topic", "op", "data"), batch_id, state))
        earlier = sinks.read_state(spark, state, snapshots, batch_id)
        known = changes if earlier is None else earlier.unionByName(changes)
        lines = wh.detail_rows(routed).select("seq", "detail_id", "sku_id")
        open_before = _waiting_lines(spark, waiting, batch_id)
        newest = batch.agg(F.max("seq")).scalar()
        if open_before is not None:
            lines = lines.unionByName(open_before)
            newest = F.greatest(newest, open_before.agg(F.max("seq")).scalar())
        lines = lines.withColumn("_open", wh.log_block(F.col("seq"), block_size) >= wh.log_block(newest, block_size))
        lines = lines.persist()
        sinks.write_batch(wh.lines_as_of_dimensions(lines.where(~F.col("_open")), known, block_size), batch_id, lines_sink)
        if (batch_id + 1) % snapshot_every == 0:
            sinks.write_batch(_latest_changes(known), batch_id, snapshots)
        sinks.write_batch(lines.where("_open").drop("_open"), batch_id, waiting)
        lines.unpersist()
        routed.unpersist()

    return sinks.run_available(changes_stream.writeStream.outputMode("append").foreachBatch(write), checkpoint)


def read_enriched_lines(spark: SparkSession, base: str, block_size: int = 1000) -> DataFrame:
    """Each line as enriched with its block; lines of the newest block show what is known of it so far.

    A line that was delivered again counts once: the one with the lowest log position, as first published.
    """
    lines = sinks.read_batches(spark, f"{base}/lines")
    waiting = _waiting_lines(spark, f"{base}/waiting")
    known = sinks.read_state(spark, f"{base}/changes", f"{base}/snapshots")
    newest = wh.lines_as_of_dimensions(waiting, known, block_size).withColumn("batch_id", F.lit(1 << 31))
    rows = lines.unionByName(newest)
    first = rows.groupBy("detail_id").agg(F.min_by(F.struct(*LINE_COLUMNS[1:]), F.struct("seq", "batch_id")).alias("v"))
    return first.select("detail_id", "v.*")
