"""Stored tables that are loaded again, by day or together. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import logs, order_store
from marketlens.plans import logs as log_plans
from marketlens.plans import metrics, warehouse
from marketlens.sources import files


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(n):
    return dt.date(2026, 1, n)


def orders_and_lines(spark, orders):
    """Enriched orders with one line each; columns that do not matter are null."""
    kinds = "order_id bigint, user_id bigint, create_time timestamp, final_total_amount decimal(18,2)"
    df = spark.createDataFrame([(i, u, t and dt.datetime(2026, 1, *t), a and Decimal(a)) for i, u, t, a in orders], kinds)
    df = df.withColumn("create_date", F.to_date("create_time"))
    for field in order_store.ORDERS.split(", "):
        name, kind = field.strip().split(" ")
        if name not in df.columns and name != "dt":
            df = df.withColumn(name, F.lit(None).cast(kind))
    wide = df.withColumn("detail_id", F.col("order_id")).withColumn("dt", F.col("create_date"))
    for field in order_store.LINES.split(", "):
        name, kind = field.strip().split(" ")
        if name not in wide.columns:
            wide = wide.withColumn(name, F.lit(None).cast(kind))
    return df, wide


ORDERS = [(1, 7, (1, 9), "10.00"), (2, 7, (1, 8), "5.00"), (3, 8, (1, 9), None), (4, 7, (2, 9), "1.00"), (5, 9, (2, 9), "2.50"),
          (6, None, (2, 9), "3.00"), (7, 10, (4, 1), "4.00"), (8, 8, None, "9.00"), (9, 9, (4, 1), "1.00")]
REPORT = [(day(1), 3, 2, 0, 2, Decimal("5.00"), 3), (day(2), 3, 1, 1, 3, Decimal("2.50"), 3), (day(4), 2, 1, 1, 4, Decimal("4.00"), 2)]


def test_days_loaded_in_any_order_or_again_give_the_same_report(spark, tmp_path):
    orders, wide = orders_and_lines(spark, ORDERS)
    at_once, shuffled = str(tmp_path / "at_once"), str(tmp_path / "shuffled")
    order_store.load(orders, wide, at_once)
    assert rows_of(order_store.daily_buyers(spark, at_once)) == REPORT
    for days in ([day(4)], [day(1), day(2)], [day(4)], [day(2), day(3)]):
        order_store.load(orders, wide, shuffled, days)
    assert rows_of(order_store.daily_buyers(spark, shuffled)) == REPORT
    assert order_store.read_orders(spark, shuffled).where("is_first_order").count() == 4


def test_known_buyers_are_never_new_and_a_day_can_be_emptied(spark, tmp_path):
    orders, wide = orders_and_lines(spark, ORDERS)
    store = str(tmp_path / "store")
    order_store.load(orders, wide, store)
    known = spark.createDataFrame([(7,), (7,), (99,), (None,)], "user_id bigint")
    report = rows_of(order_store.daily_buyers(spark, store, known))
    assert [r[2:6] for r in report] == [(1, 1, 3, Decimal("0.00")), (1, 1, 4, Decimal("2.50")), (1, 1, 5, Decimal("4.00"))]
    order_store.load(orders.where("order_id < 0"), wide.where("order_id < 0"), store, [day(2)])
    assert [r[0] for r in rows_of(order_store.daily_buyers(spark, store))] == [day(1), day(4)]


def test_an_empty_load_gives_an_empty_report(spark, tmp_path):
    orders, wide = orders_and_lines(spark, ORDERS)
    order_store.load(orders.where("order_id < 0"), wide.where("order_id < 0"), str(tmp_path / "store"))
    assert order_store.daily_buyers(spark, str(tmp_path / "store")).count() == 0


def test_daily_order_load_agrees_with_the_plain_queries(spark, small, tmp_path):
    report = warehouse.daily_order_load(spark, small, store=str(tmp_path / "store"))
    totals = {r.dt: r.gmv_count for r in warehouse.daily_gmv(spark, small).collect() if r.dt is not None}
    lines = {r.dt: r["count"] for r in warehouse.order_wide(spark, small).groupBy("dt").count().collect()}
    rows = report.collect()
    assert {r.dt: r.orders for r in rows} == totals
    assert {r.dt: r.wide_lines for r in rows if r.wide_lines} == {d: n for d, n in lines.items() if d is not None}
    firsts = warehouse.order_info_enriched(spark, small).where("is_first_order AND create_date IS NOT NULL AND user_id IS NOT NULL")
    assert sum(r.new_buyers for r in rows) == max(rows, key=lambda r: r.dt).known_buyers == firsts.count()
    assert sum(r.first_order_amount for r in rows) == firsts.agg(F.sum("final_total_amount")).first()[0]


def test_event_tables_have_their_own_columns_and_a_rerun_adds_nothing(spark, small, tmp_path):
    store = str(tmp_path / "events")
    first = rows_of(log_plans.app_event_tables(spark, small, store))
    assert first and rows_of(log_plans.app_event_tables(spark, small, store)) == first
    events = log_plans.app_event_rows(spark, small)
    for name, keys in logs.EVENT_PAYLOADS.items():
        table = files.read_event_table(spark, store, name, [*logs.EVENT_KEYS, *keys])
        assert table.count() == events.where(F.col("event_name") == name).count()
        assert table.columns[-len(keys):] == keys


def test_event_payloads_are_typed(spark):
    kv = {"comment_id": "-12", "userid": "1.5", "other_id": "7 ", "praise_count": "9" * 30, "content": " x ", "goodsid": "3"}
    rows = [(1, 0, dt.datetime(2026, 1, 1, 23), "comment", kv), (1, 1, dt.datetime(2026, 1, 1, 23), "display", kv),
            (1, 2, dt.datetime(2026, 1, 1, 23), "Comment", kv), (1, 3, dt.datetime(2026, 1, 1, 23), "error", {})]
    events = spark.createDataFrame(rows, "line_id bigint, event_index int, server_time timestamp, event_name string, kv map<string,string>")
    for name in ("event_time", "mid", "uid", "os", "ar"):
        events = events.withColumn(name, F.lit(None).cast("string"))
    comment, display, error = logs.typed_events(events).orderBy("event_index").collect()
    assert (comment.comment_id, comment.userid, comment.other_id, comment.praise_count, comment.content) == (-12, None, None, None, " x ")
    assert comment.goodsid is None and display.goodsid == "3" and display.comment_id is None and error.errorBrief is None


def test_published_tables_change_together(spark, tmp_path):
    root = str(tmp_path)
    one, two = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    files.publish_tables({"a": one, "b": one}, root)
    files.replace_collection(two, root, "a")  # a refresh that stopped after its first table
    assert [df.first().n for df in files.read_published(spark, root).values()] == [1, 1]
    files.publish_tables({"a": two, "b": two}, root)
    assert {name: df.first().n for name, df in files.read_published(spark, root).items()} == {"a": 2, "b": 2}


def test_dashboard_days_add_up(spark, small, tmp_path):
    store = str(tmp_path / "dashboard")
    days = metrics.dashboard_refresh(spark, small, store)
    first = rows_of(days)
    assert len({r[0] for r in first}) == len(first)
    devices = metrics._activity(spark, small).select("mid").distinct().count()
    assert days.agg(F.sum("new_devices")).first()[0] == devices
    tables = files.read_published(spark, store)
    assert rows_of(tables["sales"]) == rows_of(warehouse.daily_gmv(spark, small))
    assert rows_of(tables["provinces"]) == rows_of(warehouse.province_gmv(spark, small))
    assert rows_of(metrics.dashboard_refresh(spark, small, store)) == first
