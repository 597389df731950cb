"""Dashboard metrics: active devices, trends, retention and the conversion funnel.

Distinct counts over growing periods (week to date, month to date) are done
without a distinct per period: each device is counted once, on its first
active day within the period, and the per-day counts are summed along a
calendar. Both steps are aggregations that combine map-side; only the
calendar (one row per day) meets a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def device_activity(flat_records: DataFrame) -> DataFrame:
    """Distinct (mid, dt) pairs: a device is active on the UTC date of any of its records."""
    return flat_records.select("mid", "dt").distinct()


def _calendar(activity: DataFrame) -> DataFrame:
    bounds = activity.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("dt")).where(F.col("dt").isNotNull())


def _first_in_period(activity: DataFrame, period_start) -> DataFrame:
    firsts = activity.groupBy("mid", period_start.alias("p")).agg(F.min("dt").alias("dt"))
    return firsts.groupBy("dt").agg(F.count("*").alias("n"))


def active_device_counts(activity: DataFrame) -> DataFrame:
    """Distinct active devices per day, week to date (from Monday) and month to date."""
    cal = _calendar(activity)
    day = activity.groupBy("dt").agg(F.count("*").alias("day_count"))
    wk = _first_in_period(activity, F.date_trunc("week", F.col("dt")).cast("date")).withColumnRenamed("n", "wk_new")
    mn = _first_in_period(activity, F.trunc(F.col("dt"), "month")).withColumnRenamed("n", "mn_new")
    x = (cal.join(day, "dt", "left").join(wk, "dt", "left").join(mn, "dt", "left")
         .fillna(0, ["day_count", "wk_new", "mn_new"]))
    to_date = (Window.unboundedPreceding, 0)
    week_w = Window.partitionBy(F.date_trunc("week", F.col("dt"))).orderBy("dt").rowsBetween(*to_date)
    month_w = Window.partitionBy(F.trunc(F.col("dt"), "month")).orderBy("dt").rowsBetween(*to_date)
    return x.select(
        "dt",
        F.col("day_count").cast("bigint").alias("day_count"),
        F.sum("wk_new").over(week_w).cast("bigint").alias("wk_count"),
        F.sum("mn_new").over(month_w).cast("bigint").alias("mn_count"),
        (F.dayofweek("dt") == 1).alias("is_weekend"),
        (F.col("dt") == F.last_day("dt")).alias("is_monthend"),
    )


def active_totals(counts: DataFrame, as_of: str) -> DataFrame:
    row = counts.where(F.col("dt") == F.lit(as_of).cast("date"))
    return row.select(
        F.explode(F.array(
            F.struct(F.lit("day").alias("period"), F.col("day_count").alias("total")),
            F.struct(F.lit("week").alias("period"), F.col("wk_count").alias("total")),
            F.struct(F.lit("month").alias("period"), F.col("mn_count").alias("total")),
        )).alias("p"), "is_weekend", "is_monthend").select("p.period", "p.total", "is_weekend", "is_monthend")


def _numbered_newest_first(df: DataFrame) -> DataFrame:
    # df is already cut to a bounded number of rows (at most a few hundred days)
    return df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("dt").desc())).cast("int"))


def daily_active_trend(counts: DataFrame, as_of: str, days: int = 10) -> DataFrame:
    d = F.lit(as_of).cast("date")
    x = counts.where(F.col("dt").between(F.date_sub(d, days - 1), d)).select("dt", "day_count")
    return _numbered_newest_first(x).select("pos", "dt", "day_count")


def _period_end_trend(counts: DataFrame, as_of: str, rows: int, flag: str, value: str) -> DataFrame:
    latest = (counts.where(F.col("dt") <= F.lit(as_of).cast("date"))
              .orderBy(F.col("dt").desc()).limit(rows))
    ranked = latest.withColumn("_r", F.row_number().over(Window.orderBy(F.col("dt").desc())))
    kept = ranked.where((F.col("_r") == 1) | F.col(flag)).select("dt", value)
    return _numbered_newest_first(kept).select("pos", "dt", value)


def weekly_active_trend(counts: DataFrame, as_of: str) -> DataFrame:
    return _period_end_trend(counts, as_of, 63, "is_weekend", "wk_count")


def monthly_active_trend(counts: DataFrame, as_of: str) -> DataFrame:
    return _period_end_trend(counts, as_of, 270, "is_monthend", "mn_count")


def retention_rates(activity: DataFrame, days: int = 6) -> DataFrame:
    """Of the devices first seen on a date, the share active exactly N days later."""
    first = activity.groupBy("mid").agg(F.min("dt").alias("create_date"))
    last_dt = activity.agg(F.max("dt").alias("last_dt"))
    cohorts = first.groupBy("create_date").agg(F.count("*").alias("new_mid_count"))
    retained = (activity.join(first, "mid")
                .withColumn("retention_day", F.datediff("dt", "create_date"))
                .where(F.col("retention_day").between(1, days))
                .groupBy("create_date", "retention_day").agg(F.count("*").alias("retained")))
    grid = (cohorts.select("create_date", "new_mid_count",
                           F.explode(F.sequence(F.lit(1), F.lit(days))).alias("retention_day"))
            .withColumn("stat_date", F.date_add("create_date", F.col("retention_day"))))
    grid = grid.where(F.col("stat_date") <= last_dt.scalar())
    out = grid.join(retained, ["create_date", "retention_day"], "left").fillna(0, ["retained"])
    return out.select(
        "create_date", F.col("retention_day").cast("int").alias("retention_day"), "stat_date",
        F.col("new_mid_count").cast("bigint").alias("new_mid_count"),
        F.col("retained").cast("bigint").alias("retained"),
        (F.col("retained") / F.col("new_mid_count")).cast("double").alias("retention_ratio"))


def retention_matrix(rates: DataFrame, days: int = 6) -> DataFrame:
    """One row per cohort with its day-1 to day-N ratios; a day beyond the data is 0."""
    aggs = [F.coalesce(F.max(F.when(F.col("retention_day") == k, F.col("retention_ratio"))), F.lit(0.0)).alias(f"d{k}")
            for k in range(1, days + 1)]
    return rates.groupBy("create_date").agg(F.max("new_mid_count").alias("new_mid_count"), *aggs)


def conversion_funnel(events: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """By day: distinct visitors, ordering users and paying users, with stage ratios.

    ``events`` has (mid, server_time), ``orders`` (user_id, create_date) and
    ``payments`` (user_id, dt). Each count is a distinct over (day, id) pairs,
    which is two aggregations, not a per-day set.
    """
    v = (events.select(F.to_date("server_time").alias("dt"), "mid").where(F.col("mid").isNotNull())
         .distinct().groupBy("dt").agg(F.count("*").alias("visitors")))
    o = (orders.select(F.col("create_date").alias("dt"), "user_id").where(F.col("user_id").isNotNull())
         .distinct().groupBy("dt").agg(F.count("*").alias("order_users")))
    p = (payments.select("dt", "user_id").where(F.col("user_id").isNotNull())
         .distinct().groupBy("dt").agg(F.count("*").alias("pay_users")))
    x = v.join(o, "dt", "full").join(p, "dt", "full").where(F.col("dt").isNotNull())
    x = x.fillna(0, ["visitors", "order_users", "pay_users"])
    return x.select(
        "dt", F.col("visitors").cast("bigint").alias("visitors"),
        F.col("order_users").cast("bigint").alias("order_users"),
        F.col("pay_users").cast("bigint").alias("pay_users"),
        F.try_divide(F.col("order_users").cast("double"), F.col("visitors")).alias("visit_to_order"),
        F.try_divide(F.col("pay_users").cast("double"), F.col("order_users")).alias("order_to_pay"))


def funnel_percentages(funnel: DataFrame, day: str) -> DataFrame:
    row = funnel.where(F.col("dt") == F.lit(day).cast("date"))
    return row.select(F.explode(F.array(
        F.struct(F.lit("visit_to_order").alias("stage"), (F.col("visit_to_order") * 100).alias("percent")),
        F.struct(F.lit("order_to_pay").alias("stage"), (F.col("order_to_pay") * 100).alias("percent")),
    )).alias("s")).select("s.stage", "s.percent")


def hourly_first_visits(flat_records: DataFrame, as_of: str) -> DataFrame:
    """New daily (game, device) keys by hour of their earliest record, for a date and the day before."""
    keys = flat_records.groupBy("game_name", "dt", "mid").agg(F.min("ts").alias("ts"))
    d = F.lit(as_of).cast("date")
    counts = (keys.where(F.col("dt").between(F.date_sub(d, 1), d))
              .groupBy(F.hour("ts").alias("hr"))
              .agg(F.count_if(F.col("dt") == d).alias("today"),
                   F.count_if(F.col("dt") == F.date_sub(d, 1)).alias("yesterday")))
    hours = flat_records.sparkSession.range(24).select(F.col("id").cast("int").alias("hr"))
    return (hours.join(counts, "hr", "left").fillna(0, ["today", "yesterday"])
            .select("hr", F.col("today").cast("bigint").alias("today"),
                    F.col("yesterday").cast("bigint").alias("yesterday")))


# ---------------------------------------------------------------- the dashboard's days

def new_devices(activity: DataFrame) -> DataFrame:
    """Devices by their first active date."""
    firsts = activity.groupBy("mid").agg(F.min("dt").alias("dt"))
    return firsts.groupBy("dt").agg(F.count("*").alias("new_devices"))


def daily_figures(summaries: dict[str, DataFrame], firsts: DataFrame) -> DataFrame:
    """The summary tables' figures of each day in one row; a table without the day leaves its columns null."""
    next_day = summaries["retention"].where(F.col("retention_day") == 1).select(
        F.col("create_date").alias("dt"), F.col("retention_ratio").alias("next_day_retention"))
    active = (summaries["activity"].select("dt", "day_count", "wk_count", "mn_count").join(firsts, "dt", "left")
              .fillna(0, ["new_devices"]))
    days = active.join(summaries["sales"], "dt", "full").join(summaries["conversion"], "dt", "full")
    return days.join(next_day, "dt", "left").select(
        "dt", "day_count", "wk_count", "mn_count", "new_devices", "next_day_retention", "gmv_count", "gmv_amount",
        "visitors", "order_users", "pay_users", "visit_to_order", "order_to_pay")
