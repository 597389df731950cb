"""Brand popularity trend: favourite-brand switches kept in state across the stream, summed in sliding windows.

Three linked queries:

1. ``numbers``: a count per (user, brand) is kept in state, and each view gets its number.
2. ``deltas``: counts only grow, so a user's favourite is the greatest (number, brand) seen so far. The state of a user is
   that one pair, and a view costs the same however many brands its user has seen.
3. ``trend``: the deltas summed by brand in one-hour windows sliding by one minute.

Most users have few views in a micro-batch, and a Python call for each user takes far longer than the views. The first
two steps therefore deal their keys into buckets, and one call handles a bucket, whose state lists its keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlens.streaming import sinks

NUMBERED = "uid string, brand string, n long, event_time long, file_pos long"
DELTA_OUT = "uid string, brand string, delta int, event_time long, file_pos long"
BUCKETS = 1024  # a stream that has begun keeps its number


def _in_buckets(stream: DataFrame, *keys: str) -> DataFrame:
    return stream.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)))


def _number(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    views = pd.concat(list(batches), ignore_index=True).sort_values("file_pos")
    counts = {(uid, brand): n for uid, brand, n in json.loads(state.get[0])} if state.exists else {}
    numbers = []
    for pair in zip(views["uid"], views["brand"]):
        counts[pair] = counts.get(pair, 0) + 1
        numbers.append(counts[pair])
    state.update((json.dumps([(*pair, n) for pair, n in counts.items()]),))
    yield views.assign(n=numbers)[["uid", "brand", "n", "event_time", "file_pos"]]


def start_view_numbers(views_stream: DataFrame, topic: str, checkpoint: str):
    """Number each user's views of each brand in arrival order, which ``file_pos`` gives, and publish them to ``topic``.

    A redelivered view counts once, however much later it comes, so the distinct views are remembered for good.
    """
    sinks.keep_state_on_disk(views_stream.sparkSession)
    views = (views_stream.dropDuplicates(["uid", "use_type", "brand", "product_id", "event_time"])
             .where(F.col("brand").isNotNull()).select("uid", "brand", "event_time", "file_pos"))
    numbered = _in_buckets(views, "uid", "brand").groupBy("bucket").applyInPandasWithState(
        _number, NUMBERED, "counts string", "append", GroupStateTimeout.NoTimeout)
    return sinks.publish_stream(numbered, topic, checkpoint)


def _switch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    views = pd.concat(list(batches), ignore_index=True).sort_values("file_pos")
    best = {uid: (n, brand) for uid, n, brand in json.loads(state.get[0])} if state.exists else {}
    out = []
    for uid, brand, n, event_time, file_pos in zip(*(views[c] for c in ("uid", "brand", "n", "event_time", "file_pos"))):
        before = best.get(uid)
        if before is None or (n, brand) > before:
            if before is None or brand != before[1]:
                out += [] if before is None else [(uid, before[1], -1, event_time, file_pos)]
                out.append((uid, brand, 1, event_time, file_pos))
            best[uid] = (int(n), brand)
    state.update((json.dumps([(uid, *pair) for uid, pair in best.items()]),))
    yield pd.DataFrame(out, columns=["uid", "brand", "delta", "event_time", "file_pos"])


def start_brand_deltas(numbered_stream: DataFrame, topic: str, checkpoint: str):
    """Each change of a user's favourite as -1 for the old brand and +1 for the new one, published to ``topic``."""
    sinks.keep_state_on_disk(numbered_stream.sparkSession)
    deltas = _in_buckets(numbered_stream, "uid").groupBy("bucket").applyInPandasWithState(
        _switch, DELTA_OUT, "favourites string", "append", GroupStateTimeout.NoTimeout)
    return sinks.publish_stream(deltas, topic, checkpoint)


def start_brand_trend(deltas_stream: DataFrame, sink: str, checkpoint: str, size: str = "1 hour",
                      slide: str = "1 minute"):
    """Sum deltas by brand in sliding windows; a late delta counts in the windows that are still open."""
    trend = (deltas_stream.withColumn("ts", F.timestamp_millis("event_time")).withWatermark("ts", "5 seconds")
             .groupBy(F.window("ts", size, slide).alias("w"), "brand").agg(F.sum("delta").alias("delta_sum"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "brand",
                     F.col("delta_sum").cast("bigint").alias("delta_sum")))
    writer = trend.writeStream.outputMode("update").foreachBatch(lambda b, i: sinks.write_batch(b, i, sink))
    return sinks.run_available(writer, checkpoint, one_stateful_step=True)


def read_brand_trend(spark: SparkSession, sink: str) -> DataFrame:
    return sinks.fold_latest(sinks.read_batches(spark, sink), ["window_start", "brand"], ["window_end", "delta_sum"])
