"""What the streamed order warehouse misses: lines without an order, and pairs that change too far apart to be joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import MONEY

JOIN_SECONDS = 20  # the streamed join pairs an order and a line whose change times are at most this far apart


def _matched(orders: DataFrame, details: DataFrame) -> tuple[DataFrame, Column]:
    """Lines with ``has_order`` and, as a condition, whether the stream can never pair them with the order they have."""
    times = orders.select("order_id", F.col("change_time").alias("order_time"), F.lit(True).alias("has_order"))
    apart = F.abs(F.unix_micros("change_time") - F.unix_micros("order_time")) > JOIN_SECONDS * 1_000_000
    return details.join(times, "order_id", "left"), F.col("has_order") & F.coalesce(apart, F.lit(True))


def lost_lines(orders: DataFrame, details: DataFrame) -> DataFrame:
    """``(detail_id, order_id)`` of the lines whose order arrived, but which the streamed join never pairs with it."""
    lines, lost = _matched(orders, details)
    return lines.where(lost).select("detail_id", "order_id")


def daily_gaps(orders: DataFrame, details: DataFrame, shares: DataFrame) -> DataFrame:
    """Orders, lines and their gaps by date, orders and lines each dated by their own creation; an unknown date is a row.

    ``shares`` has the ``final_detail_amount`` of lost lines at least. An order is incomplete if its lines do not add up
    to its original total; missing values count as 0.
    """
    listed = details.groupBy("order_id").agg(F.sum(F.col("order_price") * F.col("sku_num")).alias("listed"))
    whole = F.coalesce("original_total_amount", F.lit(0)) == F.coalesce("listed", F.lit(0))
    by_order = orders.join(listed, "order_id", "left").groupBy(F.to_date("create_time").alias("dt")).agg(
        F.count("*").alias("orders"), F.count_if(~whole).alias("incomplete_orders"))
    lines, lost = _matched(orders, details)
    amounts = shares.select("detail_id", F.col("final_detail_amount").alias("share"))
    by_line = lines.withColumn("lost", lost).join(amounts, "detail_id", "left").groupBy(F.to_date("create_time").alias("dt")).agg(
        F.count("*").alias("lines"), F.count_if(F.col("has_order").isNull()).alias("orphan_lines"),
        F.count_if("lost").alias("lost_lines"), F.sum(F.when(F.col("lost"), F.col("share"))).alias("lost_amount"))
    counts = ["orders", "lines", "orphan_lines", "lost_lines", "lost_amount", "incomplete_orders"]
    days = by_order.unionByName(by_line, allowMissingColumns=True).groupBy("dt").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
    return days.withColumn("lost_amount", F.col("lost_amount").cast(MONEY))
