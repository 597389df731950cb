"""Streams that keep state or stores across triggers, stops and repeated deliveries. All rows are made up for the tests."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from marketlens.operators import brands as brand_jobs
from marketlens.streaming import brands, enrich, sinks


def feed(spark, path, parts, schema, run):
    """Hand over ``parts`` one after the other, running the stream after each."""
    for rows in parts:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
        run(sinks.read_topic(spark, path, schema))


def forget_last_commit(checkpoint):
    """What a stop between a batch's output and its commit leaves: the batch will run again."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def change_log(n, seed):
    """Changes of three SKUs, two brands and two categories, between order lines."""
    rnd, log = random.Random(seed), []
    for seq in range(1, n + 1):
        kind = rnd.choice(["sku_info", "base_trademark", "base_category3", "order_detail", "order_detail"])
        op = "insert" if kind == "order_detail" else rnd.choice(["insert", "update", "delete"])
        data = {"sku_info": {"id": str(rnd.randint(1, 3)), "price": f"{seq}.50", "sku_name": f"s{seq}",
                             "tm_id": str(rnd.randint(1, 3)), "category3_id": str(rnd.randint(1, 2))},
                "base_trademark": {"tm_id": str(rnd.randint(1, 2)), "tm_name": f"t{seq}"},
                "base_category3": {"id": str(rnd.randint(1, 2)), "name": f"c{seq}"},
                "order_detail": {"id": 1000 + seq, "order_id": 1, "sku_id": rnd.randint(1, 4), "order_price": 1, "sku_num": 1}}
        log.append((seq, "maxwell", json.dumps({"table": kind, "type": op, "ts": 1767225600, "data": data[kind]})))
    return log


def lines_by_hand(log, block_size):
    """The same enrichment with one dictionary for each dimension."""
    state, out = {"sku_info": {}, "base_trademark": {}, "base_category3": {}}, set()
    blocks = {}
    for seq, _, value in log:
        blocks.setdefault(seq // block_size, []).append(json.loads(value))
    for block in sorted(blocks):
        for r in blocks[block]:
            if r["table"] in state:
                state[r["table"]][r["data"].get("tm_id" if r["table"] == "base_trademark" else "id")] = r["data"]
        for r in blocks[block]:
            if r["table"] == "order_detail":
                sku = state["sku_info"].get(str(r["data"]["sku_id"]), {})
                brand = state["base_trademark"].get(sku.get("tm_id"), {})
                category = state["base_category3"].get(sku.get("category3_id"), {})
                out.add((r["data"]["id"], sku.get("sku_name"), brand.get("tm_name"), category.get("name")))
    return out


def test_lines_see_their_whole_block_however_triggers_cut_the_log(spark, tmp_path):
    log, schema = change_log(90, 4), "seq bigint, topic string, value string"
    # cuts lie inside blocks, the third part repeats earlier rows, and a batch runs twice
    parts = [log[:17], log[17:40], log[5:45], log[45:46], log[46:90]]
    for block_size in (1, 7):
        base = str(tmp_path / f"blocks{block_size}")
        checkpoint = f"{base}/checkpoint"

        def run(stream):
            enrich.start_dimension_enrichment(stream, base, checkpoint, block_size, snapshot_every=2)

        feed(spark, f"{base}/source", parts[:3], schema, run)
        forget_last_commit(checkpoint)
        feed(spark, f"{base}/source", parts[3:], schema, run)
        got = enrich.read_enriched_lines(spark, base, block_size).select(
            "detail_id", "sku_name_then", "tm_name_then", "category3_name_then").collect()
        assert len(got) == len({r[0] for r in got})
        assert {tuple(r) for r in got} == lines_by_hand(log, block_size)


def record(partition, offset, at, kind="3", ts=1767225600000, mid="d1", en="diamondShop"):
    body = {"common": {"mid": mid, "uid": "", "game_name": "g"}, "events": [{"en": en, "kv": {"buyKind": kind, "clientTime": 5}}]}
    if ts is not None:
        body["ts"] = ts
    return partition, offset, dt.datetime(2026, 1, 1) + dt.timedelta(hours=at), json.dumps(body)


RECORDS = "kafka_partition int, kafka_offset bigint, arrived_at timestamp, value string"


def test_streamed_brand_switches_equal_the_batch_ones(spark, tmp_path):
    rnd, schema = random.Random(2), "uid string, use_type int, brand string, product_id bigint, event_time bigint, file_pos bigint"
    views = [(f"u{rnd.randint(1, 3)}", 0, rnd.choice(["A", "B", "C", None]), i, 1767225600000 + i * 1000, i) for i in range(120)]
    views.append((*views[3][:5], 120))  # delivered again
    base = str(tmp_path)

    def run(stream):
        brands.start_view_numbers(stream, f"{base}/numbers", f"{base}/cp1")
        brands.start_brand_deltas(sinks.read_topic(spark, f"{base}/numbers", brands.NUMBERED), f"{base}/deltas", f"{base}/cp2")

    feed(spark, f"{base}/source", [views[:50], views[50:51], views[51:]], schema, run)
    got = spark.read.schema(brands.DELTA_OUT).parquet(f"{base}/deltas").select(
        "uid", F.timestamp_millis("event_time").alias("ts"), "brand", "delta")
    want = brand_jobs.brand_switch_deltas(spark.createDataFrame(views, schema).drop("file_pos")).select("uid", "ts", "brand", "delta")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_brand_counts_take_one_state_entry_for_many_users(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(brands, "BUCKETS", 4)
    schema = "uid string, use_type int, brand string, product_id bigint, event_time bigint, file_pos bigint"
    parts = [[(f"u{i}", 0, "A", 1, i, i) for i in range(40)], [(f"u{i}", 0, "B", k, i, 100 + 2 * i + k) for i in range(40) for k in (0, 1)]]
    base, calls = str(tmp_path), []

    def run(stream):
        brands.start_view_numbers(stream, f"{base}/numbers", f"{base}/cp1")
        numbered = sinks.read_topic(spark, f"{base}/numbers", brands.NUMBERED)
        calls.append(brands.start_brand_deltas(numbered, f"{base}/deltas", f"{base}/cp2").lastProgress["stateOperators"][0])

    feed(spark, f"{base}/source", parts, schema, run)
    assert max(c["numRowsTotal"] for c in calls) <= 4
    got = spark.read.schema(brands.DELTA_OUT).parquet(f"{base}/deltas").groupBy("brand", "delta").count().collect()
    assert {tuple(r) for r in got} == {("A", 1, 40), ("A", -1, 40), ("B", 1, 40)}


def test_a_stream_deals_its_state_into_one_part_for_each_core_at_most(spark, tmp_path):
    source, checkpoint = str(tmp_path / "source"), tmp_path / "checkpoint"
    spark.range(20).write.parquet(source)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        sinks.publish_stream(sinks.read_topic(spark, source, "id long").dropDuplicates(), str(tmp_path / "topic"), str(checkpoint))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    stores = [p for p in (checkpoint / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(stores) == spark.sparkContext.defaultParallelism
    assert spark.read.parquet(str(tmp_path / "topic")).count() == 20
