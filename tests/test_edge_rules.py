"""Worked rows for rules that only rare inputs reach."""

import datetime as dt
import time

import pandas as pd
from pyspark.sql import functions as F

from marketlens.functions.money import share_cents
from marketlens.operators import feed, logs, profiles, warehouse
from marketlens.sources.files import read_collection, replace_collection


def test_shares_of_large_orders_are_rounded_once(spark):
    df = spark.createDataFrame([(1, 1_499_999, 2_999_999), (1, 1_500_000, 2_999_999), (1, 1, 2), (-1, 1, 2), (5, 1, 0), (7, None, 3)],
                               "t long, p long, w long")
    got = [r[0] if r[0] is None else int(r[0]) for r in df.select(share_cents(F.col("t"), F.col("p"), F.col("w"))).collect()]
    assert got == [0, 1, 1, -1, None, None]


class State:
    """A state that is kept between calls, as Spark would."""

    hasTimedOut, exists, get = False, False, None

    def update(self, value):
        self.exists, self.get = True, value

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, at):
        pass


def test_an_unreadable_newer_age_does_not_fall_back(spark):
    at = dt.datetime(2026, 1, 1)
    regs = spark.createDataFrame([("u", at, "a", "30", None, None, None), ("u", at + dt.timedelta(1), None, "old", "1", None, None),
                                  ("v", at, "b", "30", None, None, None), ("v", at + dt.timedelta(1), None, None, "1", None, None)],
                                 "uid string, created_at timestamp, name string, age string, phone string, email string, address string")
    none = spark.createDataFrame([], "uid string, keywords string, favourite string")
    got = {r["uid"]: (r["name"], r["age"]) for r in profiles.merge_profiles(regs, none, none).collect()}
    assert got == {"u": ("a", None), "v": ("b", 30)}


def test_readers_get_the_newest_version(spark, tmp_path, monkeypatch):
    clock = time.time_ns()
    for minutes in (0, 4, 8):
        monkeypatch.setattr(time, "time_ns", lambda: clock + minutes * 60 * 10 ** 9)
        replace_collection(spark.range(minutes, minutes + 1), str(tmp_path), "c")
        assert read_collection(spark, str(tmp_path), "c").first()["id"] == minutes


def test_posts_are_numbered_across_buckets(spark):
    rows = [(i, "u", "publish", None, f"p{i}", (i * 7919) % 50 * 10_000_000) for i in range(200)]
    actions = spark.createDataFrame(rows, "seq long, uid string, action string, target string, content string, ts long")
    got = feed.posts_by_author(actions, spark.createDataFrame([("u",)], "author string")).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 201))
    assert [(r["ts"], r["post_seq"]) for r in got] == sorted((r[5], r[0]) for r in rows)


def test_topics_are_stored_in_folders_of_their_own(spark, tmp_path):
    rows = [(1, "ods_order_info", "insert", None, "{}"), (2, "ods_sku_info", "insert", None, "{}")]
    routed = spark.createDataFrame(rows, "seq long, out_topic string, op string, change_time timestamp, data string")
    warehouse.store_topics(routed, str(tmp_path / "t"))
    plan = spark.read.parquet(str(tmp_path / "t")).where("out_topic = 'ods_order_info'")
    assert plan.count() == 1 and "PartitionFilters: [isnotnull(out_topic" in plan._jdf.queryExecution().toString()


def test_purchase_labels(spark):
    value = '{"common": {}, "events": [{"en": "diamondShop", "kv": {"buyKind": "%s"}}], "ts": 0}'
    df = spark.createDataFrame([(0, i, value % k) for i, k in enumerate(("7", "106"))], "kafka_partition int, kafka_offset long, value string")
    got = {r["buy_kind"]: (r["price"], r["label"]) for r in logs.game_purchases(df.withColumn("arrived_at", F.current_timestamp())).collect()}
    assert got == {"7": (100, "diamond shop item 7 for $100"), "106": (0, "not for sale")}
