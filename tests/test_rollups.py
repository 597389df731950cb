"""Visits, cohorts, suggestions and sales totals on a few rows made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from marketlens.operators import feed, logs, order_repair, warehouse
from marketlens.plans import movies
from marketlens.plans import warehouse as orders_plans
from marketlens.sources import files

DAY = dt.datetime(2026, 1, 1, 23, 0)


def minutes(n):
    return DAY + dt.timedelta(minutes=n)


def test_a_visit_ends_only_after_more_than_the_gap(spark):
    events = spark.createDataFrame(
        [("a", minutes(0), "newsdetail", {"action": "2"}), ("a", minutes(30), "newsdetail", {"action": "1"}),
         ("a", minutes(60), "error", {}), ("a", minutes(90) + dt.timedelta(microseconds=1), "error", {}),
         ("", minutes(0), "ad", {}), (None, minutes(0), "ad", {}), ("a", None, "ad", {}), ("b", minutes(70), "ad", {})],
        "mid string, event_time timestamp, event_name string, kv map<string,string>")
    starts = spark.createDataFrame([("a", minutes(89)), ("b", minutes(5))], "mid string, client_time timestamp")
    got = {(r.mid, r.session_no): r for r in logs.app_sessions(events, starts.limit(0)).collect()}
    assert [(got["a", i].events, got["a", i].duration_s) for i in (1, 2)] == [(3, 3600), (1, 0)]
    assert (got["a", 1].page_views, got["a", 1].errors, got["a", 1].dt) == (1, 1, dt.date(2026, 1, 1))
    got = {(r.mid, r.session_no): r for r in logs.app_sessions(events, starts).collect()}
    assert set(got) == {("a", 1), ("b", 1), ("b", 2)}
    assert (got["a", 1].launches, got["a", 1].events, got["a", 1].duration_s) == (1, 4, 5400)
    assert len(logs.app_sessions(events, starts, dt.timedelta(minutes=90)).collect()) == 2


def test_a_device_stays_in_the_cohort_of_its_earliest_record(spark):
    def record(offset, mid, ch, day, kind=None):
        events = [{"en": "diamondShop", "kv": {"buyKind": kind}}] if kind else []
        ts = int(dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc).timestamp() * 1000)
        return 0, offset, DAY, json.dumps({"common": {"mid": mid, "game_name": "g", "ch": ch}, "events": events, "ts": ts})

    rows = [record(1, "a", "late", 3, "7"), record(2, "a", "x", 1), record(3, "b", "x", 1, "1"), record(4, "c", None, 1),
            record(5, "b", "x", 3, "3"), record(5, "b", "x", 3, "3"), (0, 6, DAY, "broken")]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, arrived_at timestamp, value string")
    got = {(r.ch, r.day_number): (r.devices, r.active_devices, r.payers, r.revenue, r.revenue_per_device)
           for r in logs.game_cohort_revenue(df).collect()}
    assert got == {("x", 0): (2, 2, 1, 1, 0.5), ("x", 2): (2, 2, 2, 106, 53.0), (None, 0): (1, 1, 0, 0, 0.0)}


def test_suggestions_leave_out_the_user_and_authors_already_followed(spark):
    follows = [("u", "a"), ("u", "b"), ("a", "c"), ("b", "c"), ("a", "d"), ("a", "u"), ("a", "b"), ("z", "d"), ("u", "a"), ("a", None)]
    rows = [(i, u, "follow", t) for i, (u, t) in enumerate(follows)] + [(90, "u", "follow", "z"), (91, "u", "unfollow", "z")]
    actions = spark.createDataFrame(rows, "seq bigint, uid string, action string, target string")
    got = [tuple(r) for r in feed.follow_suggestions(actions).where("uid = 'u'").orderBy("rank").collect()]
    assert got == [("u", 1, "c", 2, 2), ("u", 2, "d", 1, 2)]
    assert feed.follow_suggestions(actions, 1).where("uid = 'u'").count() == 1


def test_the_level_tells_a_total_from_an_unknown_value(spark):
    day = dt.date(2026, 1, 1)
    lines = spark.createDataFrame(
        [(1, 7, day, 1, 5, None, "x", 2, Decimal("1.10")), (1, 7, day, 1, None, 3, "x", None, None),
         (2, 7, day, 2, 5, 3, "x", 1, Decimal("2.20")), (3, None, None, 1, 5, 3, None, 1, Decimal("4.00"))],
        "order_id bigint, user_id bigint, dt date, province_id bigint, tm_id bigint, category3_id bigint, user_age_group string, "
        "sku_num bigint, final_detail_amount decimal(18,2)")
    cube = warehouse.sales_cube(lines).collect()
    assert len({r.level for r in cube}) == 16
    totals = {(r.level, r.dt, r.tm_id): (r.orders, r.buyers, r.quantity, r.amount) for r in cube if r.level in ("", "tm_id")}
    assert totals == {("", day, None): (2, 1, 3, Decimal("3.30")), ("", None, None): (1, 0, 1, Decimal("4.00")),
                      ("tm_id", day, 5): (2, 1, 3, Decimal("3.30")), ("tm_id", day, None): (1, 1, 0, Decimal("0.00")),
                      ("tm_id", None, 5): (1, 0, 1, Decimal("4.00"))}


def test_unusable_tags_are_set_aside_with_a_reason(spark, small, tmp_path):
    first = movies.recommend_by_tags(spark, small, str(tmp_path))
    again = movies.recommend_by_tags(spark, small, str(tmp_path))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    kept, rejected = (files.read_collection(spark, str(tmp_path), c) for c in ("tags", "rejected_tags"))
    assert kept.count() + rejected.count() == spark.read.parquet(f"{small}/movie_tags.parquet").count()
    assert {r.reject_reason for r in rejected.collect()} <= {"no tag", "unknown movie"}


def test_gaps_are_counted_on_the_date_of_their_order_or_line(spark):
    late, unknown = minutes(0) + dt.timedelta(seconds=21), None
    orders = spark.createDataFrame(
        [(1, minutes(0), minutes(0), Decimal("10.00")), (2, minutes(0), minutes(120), Decimal("5.00")), (3, minutes(0), unknown, None)],
        "order_id bigint, change_time timestamp, create_time timestamp, original_total_amount decimal(18,2)")
    details = spark.createDataFrame(
        [(11, 1, minutes(0) + dt.timedelta(seconds=20), minutes(0), Decimal("2.00"), 2), (12, 1, late, minutes(120), Decimal("6.00"), 1),
         (13, 2, unknown, minutes(0), Decimal("4.00"), 1), (14, 9, minutes(0), minutes(0), None, None), (15, None, minutes(0), unknown, None, 1)],
        "detail_id bigint, order_id bigint, change_time timestamp, create_time timestamp, order_price decimal(18,2), sku_num bigint")
    shares = spark.createDataFrame([(11, Decimal("3.00")), (12, Decimal("5.00")), (13, None)], "detail_id bigint, final_detail_amount decimal(18,2)")
    assert {r.detail_id for r in order_repair.lost_lines(orders, details).collect()} == {12, 13}
    got = {r[0]: tuple(r)[1:] for r in order_repair.daily_gaps(orders, details, shares).collect()}
    assert got == {dt.date(2026, 1, 1): (1, 3, 1, 1, Decimal("0.00"), 0), dt.date(2026, 1, 2): (1, 1, 0, 1, Decimal("5.00"), 1),
                   None: (1, 1, 1, 0, Decimal("0.00"), 0)}


def test_a_repair_completes_the_wide_table_once(spark, small, tmp_path):
    wide = orders_plans.order_wide(spark, small)
    ids = sorted(r.detail_id for r in wide.select("detail_id").collect())
    wide.where("detail_id % 3 > 0").write.partitionBy("dt").parquet(f"{tmp_path}/wide")
    reports = []
    for _ in range(2):
        reports.append(sorted(map(str, orders_plans.order_warehouse_repair(spark, small, str(tmp_path)).collect())))
        assert sorted(r.detail_id for r in spark.read.parquet(f"{tmp_path}/wide").select("detail_id").collect()) == ids
    assert reports[0] == reports[1]
    shares = files.read_day_index(spark, f"{tmp_path}/payment_shares", "detail_id", "dt", "stored_at")
    stored = {r.detail_id: r.final_detail_amount for r in shares.collect()}
    expected = {r.detail_id: r.final_detail_amount for r in orders_plans.order_payment_allocation(spark, small).collect()}
    assert stored and all(expected[i] == amount for i, amount in stored.items())
