"""Readers, writers, small jobs and stream jobs on rows made up for the tests."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from marketlens.operators import aggregates, warehouse
from marketlens.sources import files
from marketlens.streaming import enrich, sinks


def test_delimited_round_trip_and_corrupt_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b", 2.5), (2, None, 1.0)], "id int, name string, score double")
    out = str(tmp_path / "tsv")
    files.write_delimited(df, out, "\t")
    back = files.load_delimited(spark, out, "\t", "id int, name string, score double")
    assert sorted((r.id, r.name, r.score) for r in back.collect()) == [(1, "a b", 2.5), (2, None, 1.0)]
    bad = str(tmp_path / "bad.txt")
    with open(bad, "w") as fh:
        fh.write("1^ x ^3.0\nnot-a-number^y^1\n")
    rows = files.load_delimited(spark, bad, "^", "id int, name string, score double", trim=True).collect()
    assert rows[0].name == "x" and rows[0]._corrupt_record is None
    assert rows[1].id is None and rows[1]._corrupt_record == "not-a-number^y^1"


def test_lines_json_csv_and_catalog(spark, tmp_path):
    d = tmp_path / "docs"
    d.mkdir()
    (d / "one.txt").write_text("a b\nc\n")
    (d / "two.txt").write_text("a\n")
    lines = files.read_lines(spark, str(d))
    assert sorted((r.file, r.line) for r in lines.collect()) == [("one.txt", "a b"), ("one.txt", "c"), ("two.txt", "a")]
    (tmp_path / "p.json").write_text('{"name":"a","age":30}\n{"name":"b"}\n')
    people = files.read_json(spark, str(tmp_path / "p.json"), "name string, age long")
    adults = files.catalog_query(spark, {"people": people}, "SELECT name FROM people WHERE age > 21")
    assert [r.name for r in adults.collect()] == ["a"]
    (tmp_path / "c.csv").write_text("u1,g1,2026-01-01\n")
    assert files.read_csv(spark, str(tmp_path / "c.csv"), ["uid", "group_id", "init_time"]).first().group_id == "g1"


def test_key_suffix_buckets_topics_and_collections(spark, tmp_path):
    df = spark.createDataFrame([(1, "u2"), (2, "u2"), (3, "u3"), (4, "u3"), (5, "u5")], "id long, uid string")
    files.write_by_key_suffix(df, str(tmp_path / "b"), "uid", 5)
    back = spark.read.parquet(str(tmp_path / "b"))
    assert sorted((r.id, r.bucket) for r in back.collect()) == [(1, 2), (2, 2), (3, 3), (4, 3), (5, 0)]
    files.write_topics(df.withColumn("t", F.concat(F.lit("ods_"), "uid")), str(tmp_path / "topics"), "t", "id")
    assert spark.read.parquet(str(tmp_path / "topics")).where("topic = 'ods_u3'").count() == 2
    files.replace_collection(df, str(tmp_path), "users")
    files.replace_collection(df.limit(1), str(tmp_path), "users")
    assert files.read_collection(spark, str(tmp_path), "users").count() == 1


def test_sum_by_dimension_and_elapsed_time(spark):
    fact = spark.createDataFrame([(1, 10), (1, 5), (2, 7), (3, 1)], "dept long, salary long")
    dim = spark.createDataFrame([(1, "ops"), (2, "dev")], "dept long, name string")
    got = {r.name: r.salary for r in aggregates.sum_by_dimension(fact, dim, "dept", "name", "salary").collect()}
    assert got == {"ops": 15, "dev": 7}
    t = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0), dt.datetime(2026, 1, 2, 0, 0, 1)),
                               (dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 1, 1, 0, 0))], "s timestamp, e timestamp")
    rows = aggregates.elapsed_time_features(t, "s", "e").collect()
    assert [(r.elapsed_days, r.seconds_since_midnight) for r in rows] == [(2, 1), (0, 3600)]


def _files_one_row_each(spark, df, path):
    for r in df.collect():
        spark.createDataFrame([r], df.schema).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.01)


def test_dimensions_apply_before_facts_of_each_batch(spark, tmp_path):
    # a made-up change log: a SKU and its brand, a line, a rename, then a second line
    def rec(table, typ, data):
        return ('{"table":"%s","type":"%s","ts":1767225600,"data":%s}' % (table, typ, data))
    rows = [
        (1, "maxwell", rec("base_trademark", "insert", '{"tm_id":"1","tm_name":"Old"}')),
        (2, "maxwell", rec("sku_info", "insert", '{"id":"9","price":"2.50","sku_name":"s","tm_id":"1","category3_id":"4"}')),
        (3, "maxwell", rec("order_detail", "insert", '{"id":100,"order_id":1,"sku_id":9,"order_price":2.5,"sku_num":1}')),
        (4, "maxwell", rec("base_trademark", "update", '{"tm_id":"1","tm_name":"New"}')),
        (5, "maxwell", rec("order_detail", "insert", '{"id":101,"order_id":1,"sku_id":9,"order_price":2.5,"sku_num":1}')),
    ]
    changes = spark.createDataFrame(rows, "seq long, topic string, value string")
    src = str(tmp_path / "src")
    _files_one_row_each(spark, changes, src)
    base = str(tmp_path / "enrich")
    enrich.start_dimension_enrichment(sinks.read_topic(spark, src, changes.schema), base, str(tmp_path / "cp"), 1)
    streamed = sorted(tuple(r) for r in enrich.read_enriched_lines(spark, base, 1).select(
        "detail_id", "tm_name_then", "price_then").collect())
    batch = sorted(tuple(r) for r in warehouse.order_lines_as_of_dimensions(warehouse.route_maxwell(changes)).select(
        "detail_id", "tm_name_then", "price_then").collect())
    assert streamed == batch and [x[1] for x in batch] == ["Old", "New"]


def test_reruns_add_nothing_and_day_index_keeps_latest(spark, tmp_path):
    from marketlens.operators import logs
    lines = spark.createDataFrame([(1, '{"en":"start"}'), (2, "bad line"), (3, "1767230551319|{}")],
                                  "line_id long, line string")
    tagged = logs.ingest_app_logs(lines)
    valid, quarantine = str(tmp_path / "valid"), str(tmp_path / "quarantine")
    files.write_ingested_logs(tagged, valid, quarantine)
    files.write_ingested_logs(tagged, valid, quarantine)
    assert spark.read.parquet(valid).count() == 2 and spark.read.parquet(quarantine).count() == 1
    assert {r.topic for r in spark.read.parquet(valid).collect()} == {"topic_start", "topic_event"}
    docs = spark.createDataFrame([(1, dt.date(2026, 1, 1), 1, "a"), (1, dt.date(2026, 1, 1), 2, "b"),
                                  (2, dt.date(2026, 1, 2), 1, "c")], "id long, day date, v long, body string")
    root = str(tmp_path / "index")
    files.index_by_day(docs, root, "id", "day", "v")
    got = sorted((r.id, r.body) for r in files.read_day_index(spark, root, "id", "day", "v").collect())
    assert got == [(1, "b"), (2, "c")]


def test_ratings_collection_sets_aside_bad_rows(spark, tmp_path):
    ratings = spark.createDataFrame([(1, 10, 4.0, 1), (1, 11, None, 2), (2, 99, 3.0, 3)],
                                    "uid long, mid long, score double, ts long")
    movies = spark.createDataFrame([(10,), (11,)], "mid long")
    good, bad = files.load_ratings_collection(ratings, movies, str(tmp_path))
    assert spark.read.parquet(good).count() == 1
    assert sorted(r.reason for r in spark.read.parquet(bad).collect()) == ["score is null", "unknown movie"]


def test_predicate_reaches_the_scan(spark, small):
    df = files.scan_with_predicate(spark, os.path.join(small, "registrations.parquet"), ["uid", "name"],
                                   F.col("uid") == "u0000000001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(uid), EqualTo(uid,u0000000001)]" in plan
    assert "ReadSchema: struct<uid:string,name:string>" in plan


def test_event_table_has_payload_columns(spark):
    from marketlens.operators import logs
    # a made-up event line
    line = '1767230551319|{"cm":{"mid":"m1"},"et":[{"ett":"1","en":"display","kv":{"goodsid":"8","place":"2"}}]}'
    tagged = logs.ingest_app_logs(spark.createDataFrame([(1, line)], "line_id long, line string"))
    t = logs.event_table(logs.typed_events(logs.app_event_rows(tagged)), "display").first()
    assert (t.goodsid, t.place, t.category) == ("8", "2", None)


def test_a_retried_batch_replaces_its_rows(spark, tmp_path):
    sink = str(tmp_path / "totals")
    sinks.write_batch(spark.createDataFrame([(1, 5)], "k long, v long"), 0, sink)
    sinks.write_batch(spark.createDataFrame([(1, 7)], "k long, v long"), 1, sink)
    sinks.write_batch(spark.createDataFrame([(1, 7)], "k long, v long"), 1, sink)  # the retry of batch 1
    assert sorted((r.batch_id, r.v) for r in sinks.read_batches(spark, sink).collect()) == [(0, 5), (1, 7)]
