from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import warehouse as wh
from marketlens.plans import warehouse as plans

WIDE_SCHEMA = ("detail_id bigint, order_id bigint, sku_price decimal(18,2), sku_num bigint, "
               "original_total_amount decimal(18,2), final_total_amount decimal(18,2), tm_id bigint, tm_name string")


def _alloc(spark, rows):
    df = spark.createDataFrame(rows, WIDE_SCHEMA)
    out = wh.allocate_payment(df).orderBy("detail_id").collect()
    return [r.final_detail_amount for r in out]


def test_three_equal_lines_take_the_remainder_last(spark):
    d = Decimal
    rows = [(i, 1, d("10.00"), 1, d("30.00"), d("20.00"), 1, "a") for i in (1, 2, 3)]
    assert _alloc(spark, rows) == [d("6.67"), d("6.67"), d("6.66")]


def test_free_order_first_line_takes_payment(spark):
    d = Decimal
    rows = [(1, 7, d("0.00"), 1, d("0.00"), d("5.00"), 1, "a"), (2, 7, d("0.00"), 2, d("0.00"), d("5.00"), 1, "a")]
    assert _alloc(spark, rows) == [d("5.00"), d("0.00")]


def test_incomplete_order_gets_only_proportional_shares(spark):
    d = Decimal
    # the line worth 10.00 of an order of 30.00 never arrived
    rows = [(1, 9, d("10.00"), 1, d("30.00"), d("20.00"), 1, "a"), (2, 9, d("10.00"), 1, d("30.00"), d("20.00"), 1, "a")]
    assert _alloc(spark, rows) == [d("6.67"), d("6.67")]


def test_line_order_is_by_detail_id_not_arrival(spark):
    d = Decimal
    rows = [(3, 1, d("10.00"), 1, d("30.00"), d("20.00"), 1, "a"), (1, 1, d("10.00"), 1, d("30.00"), d("20.00"), 1, "a"),
            (2, 1, d("10.00"), 1, d("30.00"), d("20.00"), 1, "a")]
    assert _alloc(spark, rows) == [d("6.67"), d("6.67"), d("6.66")]


def test_complete_orders_sum_to_payment_and_brands_add_up(spark, small):
    alloc = plans.order_payment_allocation(spark, small)
    wide = plans.order_wide(spark, small).select("detail_id", "order_id", "sku_price", "sku_num",
                                                  "original_total_amount", "final_total_amount")
    per_order = (wide.join(alloc.select("detail_id", "final_detail_amount"), "detail_id")
                 .groupBy("order_id")
                 .agg(F.sum(F.col("sku_price") * F.col("sku_num")).alias("lines"),
                      F.first("original_total_amount").alias("orig"),
                      F.first("final_total_amount").alias("final"),
                      F.sum("final_detail_amount").alias("paid")))
    complete = per_order.where(F.col("lines") == F.col("orig"))
    assert complete.count() > 0
    assert complete.where(F.col("paid") != F.col("final")).count() == 0
    total_lines = alloc.agg(F.sum("final_detail_amount")).first()[0]
    total_brands = plans.brand_revenue(spark, small).agg(F.sum("amount")).first()[0]
    assert total_lines == total_brands


def test_routing_keeps_fact_inserts_and_all_dimension_changes(spark):
    rows = [
        (1, "maxwell", '{"table":"order_info","type":"insert","ts":1,"data":{"id":1}}'),
        (2, "maxwell", '{"table":"order_info","type":"update","ts":1,"data":{"id":1}}'),
        (3, "maxwell", '{"table":"base_trademark","type":"delete","ts":1,"data":{"tm_id":"4"}}'),
        (4, "maxwell", '{"table":"sku_info","type":"insert","ts":1,"data":{}}'),
        (5, "maxwell", '{"table":"sku_info","type":"insert","ts":'),
        (6, "maxwell", '{"table":"cart_info","type":"insert","ts":1,"data":{"id":1}}'),
        (1, "maxwell", '{"table":"order_info","type":"insert","ts":1,"data":{"id":1}}'),
        (7, "canal", '{"table":"order_info","type":"INSERT","data":[{"id":"1"},{"id":"2"}]}'),
    ]
    changes = spark.createDataFrame(rows, "seq bigint, topic string, value string")
    routed = wh.route_maxwell(changes).orderBy("seq").collect()
    assert [(r.seq, r.out_topic, r.op) for r in routed] == [(1, "ods_order_info", "insert"),
                                                           (3, "ods_base_trademark", "delete")]
    canal = wh.route_canal(changes).orderBy("pos").collect()
    assert [(r.seq, r.pos) for r in canal] == [(7, 0), (7, 1)]
    dims = wh.current_dimensions(wh.route_maxwell(changes)).collect()
    assert [(r.dim_table, r.id, r.deleted) for r in dims] == [("base_trademark", "4", True)]
