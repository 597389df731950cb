"""The order warehouse as stored tables that are loaded day by day.

Three tables are kept by date: enriched orders, wide order lines, and each day's buyers with their earliest order of that
day. Loading a day again replaces its rows. Who is a new buyer follows from the stored days together, so days may be
loaded in any order, several at once, or twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.money import MONEY
from marketlens.sources import files

ORDERS = ("order_id bigint, user_id bigint, province_id bigint, order_status string, create_time timestamp, "
          "create_hour int, province_name string, province_area_code string, province_iso_code string, "
          "user_age_group string, user_gender string, original_total_amount decimal(18,2), "
          "benefit_reduce_amount decimal(18,2), feight_fee decimal(18,2), final_total_amount decimal(18,2), dt date")
LINES = ("detail_id bigint, order_id bigint, user_id bigint, sku_id bigint, sku_name string, sku_price decimal(18,2), "
         "sku_num bigint, create_time timestamp, hr int, province_id bigint, province_name string, "
         "province_area_code string, province_iso_code string, user_age_group string, user_gender string, "
         "original_total_amount decimal(18,2), benefit_reduce_amount decimal(18,2), feight_fee decimal(18,2), "
         "final_total_amount decimal(18,2), spu_id bigint, spu_name string, tm_id bigint, tm_name string, "
         "category3_id bigint, category3_name string, dt date")
BUYERS = "user_id bigint, create_time timestamp, order_id bigint, amount decimal(18,2), dt date"


def _names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def load(orders: DataFrame, wide: DataFrame, store: str, days: list[date] | None = None) -> None:
    """Store enriched orders and wide lines of ``days``, or of all days that have orders; orders without a date stay out."""
    orders = orders.withColumn("dt", F.col("create_date")).where(F.col("dt").isNotNull())
    wide = wide.where(F.col("dt").isNotNull())
    if days is not None:
        orders, wide = orders.where(F.col("dt").isin(days)), wide.where(F.col("dt").isin(days))
    stored = files.replace_days(orders.select(*_names(ORDERS)), f"{store}/orders", "dt", days)
    first = F.min(F.struct("create_time", "order_id", F.col("final_total_amount").alias("amount")))
    buyers = stored.where(F.col("user_id").isNotNull()).groupBy("dt", "user_id").agg(first.alias("o")).select("*", "o.*")
    files.replace_days(buyers.select(*_names(BUYERS)), f"{store}/buyers", "dt", days)
    files.replace_days(wide.select(*_names(LINES)), f"{store}/lines", "dt", days)


def _first_orders(buyers: DataFrame, known: DataFrame | None) -> DataFrame:
    """Each buyer's first order over all stored days, except for buyers known from before."""
    firsts = buyers.groupBy("user_id").agg(F.min(F.struct("create_time", "order_id", "dt", "amount")).alias("o")).select("user_id", "o.*")
    return firsts if known is None else firsts.join(known, "user_id", "left_anti")


def read_orders(spark: SparkSession, store: str, known_buyers: DataFrame | None = None) -> DataFrame:
    """The stored orders, with a flag on each buyer's first one."""
    firsts = _first_orders(files.read_days(spark, f"{store}/buyers", BUYERS), known_buyers)
    orders = files.read_days(spark, f"{store}/orders", ORDERS)
    flags = firsts.select("order_id", F.lit(True).alias("is_first_order"))
    return orders.join(flags, "order_id", "left").fillna(False, ["is_first_order"])


def daily_buyers(spark: SparkSession, store: str, known_buyers: DataFrame | None = None) -> DataFrame:
    """New, returning and known buyers of every stored day, with its orders and wide lines.

    ``known_buyers`` has the ``user_id`` of buyers from before the first day: they are never new. Users are counted by
    day first, so the running count of known buyers goes over one row for each day.
    """
    buyers = files.read_days(spark, f"{store}/buyers", BUYERS)
    known = None if known_buyers is None else known_buyers.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    listed = 0 if known is None else known.count()
    orders = files.read_days(spark, f"{store}/orders", ORDERS).groupBy("dt").agg(F.count("*").alias("orders"))
    lines = files.read_days(spark, f"{store}/lines", LINES).groupBy("dt").agg(F.count("*").alias("wide_lines"))
    new = _first_orders(buyers, known).groupBy("dt").agg(F.count("*").alias("new_buyers"), F.sum("amount").alias("spent"))
    present = buyers.groupBy("dt").agg(F.count("*").alias("buyers"))
    days = orders.join(lines, "dt", "left").join(new, "dt", "left").join(present, "dt", "left").fillna(
        0, ["wide_lines", "new_buyers", "buyers"])
    until = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("dt", "orders", "new_buyers", (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"),
                       (F.sum("new_buyers").over(until) + listed).alias("known_buyers"),
                       F.coalesce("spent", F.lit(0)).cast(MONEY).alias("first_order_amount"), "wide_lines")
