"""Dashboard queries: active devices, trends, retention, funnel, hourly first visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import logs, metrics, warehouse
from marketlens.plans import warehouse as warehouse_plans
from marketlens.session import work_dir
from marketlens.sources import files
from marketlens.sources.tables import read_table

AS_OF = "2026-04-10"


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return metrics.device_activity(logs.flatten_game_log(read_table(spark, root, "game_records")))


def active_device_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.active_device_counts(_activity(spark, root))


def active_totals(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return metrics.active_totals(active_device_counts(spark, root), as_of)


def daily_active_trend(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return metrics.daily_active_trend(active_device_counts(spark, root), as_of)


def weekly_active_trend(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return metrics.weekly_active_trend(active_device_counts(spark, root), as_of)


def monthly_active_trend(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return metrics.monthly_active_trend(active_device_counts(spark, root), as_of)


def retention_rates(spark: SparkSession, root: str, days: int = 6) -> DataFrame:
    return metrics.retention_rates(_activity(spark, root), days)


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.retention_matrix(retention_rates(spark, root))


def payments(spark: SparkSession, root: str) -> DataFrame:
    """Paying users by day: order updates whose status becomes 1002, dated by their operate time."""
    ch = (read_table(spark, root, "db_changes").where(F.col("topic") == "maxwell")
          .select("seq", "value").dropDuplicates(["seq"])
          .select(F.from_json("value", "`table` string, type string, data string").alias("r")))
    upd = ch.where((F.col("r.table") == "order_info") & (F.col("r.type") == "update"))
    d = F.from_json(F.col("r.data"), "user_id string, order_status string, operate_time string")
    return (upd.select(d.alias("d")).where(F.col("d.order_status") == "1002")
            .select(F.col("d.user_id").try_cast("bigint").alias("user_id"),
                    F.to_date(F.try_to_timestamp(F.col("d.operate_time"), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("dt")))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    events = logs.app_event_rows(logs.ingest_app_logs(read_table(spark, root, "app_log_lines")))
    orders = warehouse_plans.dated_orders(spark, root)
    return metrics.conversion_funnel(events, orders, payments(spark, root))


def funnel_percentages(spark: SparkSession, root: str, day: str = AS_OF) -> DataFrame:
    return metrics.funnel_percentages(conversion_funnel(spark, root), day)


def dashboard_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fill the dashboard's five summary tables under ``store`` and return each day's figures side by side.

    The tables are published together, so the dashboard never shows figures of two refreshes. Device activity and
    orders are stored once and shared by the summaries.
    """
    work = work_dir(spark, "dashboard")
    store = store or f"{work}/tables"
    _activity(spark, root).write.parquet(f"{work}/activity")
    warehouse_plans.order_info_enriched(spark, root).write.parquet(f"{work}/orders")
    activity, orders = spark.read.parquet(f"{work}/activity"), spark.read.parquet(f"{work}/orders")
    events = logs.app_event_rows(logs.ingest_app_logs(read_table(spark, root, "app_log_lines")))
    files.publish_tables({
        "activity": metrics.active_device_counts(activity),
        "retention": metrics.retention_rates(activity),
        "sales": warehouse.daily_gmv(orders),
        "provinces": warehouse.province_gmv(orders),
        "conversion": metrics.conversion_funnel(events, orders, payments(spark, root)),
    }, store)
    return metrics.daily_figures(files.read_published(spark, store), metrics.new_devices(activity))


def hourly_first_visits(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return metrics.hourly_first_visits(logs.flatten_game_log(read_table(spark, root, "game_records")), as_of)




# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_ACTIVITY = """
(SELECT DISTINCT value ->> '$.common.mid' AS mid, CAST(make_timestamp(CAST(value ->> '$.ts' AS BIGINT) * 1000) AS DATE) AS dt
 FROM game_records
 WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT')
   AND length(value ->> '$.common.mid') > 0 AND length(value ->> '$.common.game_name') > 0)
"""

ACTIVE_DEVICE_COUNTS_SQL = f"""
WITH a AS {_ACTIVITY},
     cal AS (SELECT CAST(unnest(range(min(dt), max(dt) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS dt FROM a)
SELECT cal.dt,
       (SELECT count(DISTINCT mid) FROM a WHERE a.dt = cal.dt) AS day_count,
       (SELECT count(DISTINCT mid) FROM a WHERE a.dt BETWEEN date_trunc('week', cal.dt) AND cal.dt) AS wk_count,
       (SELECT count(DISTINCT mid) FROM a WHERE a.dt BETWEEN date_trunc('month', cal.dt) AND cal.dt) AS mn_count,
       dayofweek(cal.dt) = 0 AS is_weekend, cal.dt = last_day(cal.dt) AS is_monthend
FROM cal
"""

RETENTION_RATES_SQL = f"""
WITH a AS {_ACTIVITY},
     f AS (SELECT mid, min(dt) AS create_date FROM a GROUP BY mid),
     c AS (SELECT create_date, count(*) AS new_mid_count FROM f GROUP BY create_date),
     g AS (SELECT create_date, new_mid_count, d AS retention_day, create_date + CAST(d AS INTEGER) AS stat_date
           FROM c, range(1, 7) r(d) WHERE create_date + CAST(d AS INTEGER) <= (SELECT max(dt) FROM a))
SELECT g.create_date, CAST(g.retention_day AS INTEGER) AS retention_day, CAST(g.stat_date AS DATE) AS stat_date,
       g.new_mid_count,
       (SELECT count(*) FROM a JOIN f USING (mid) WHERE f.create_date = g.create_date AND a.dt = g.stat_date) AS retained,
       (SELECT count(*) FROM a JOIN f USING (mid) WHERE f.create_date = g.create_date AND a.dt = g.stat_date)
         / g.new_mid_count AS retention_ratio
FROM g
"""

DAILY_ACTIVE_TREND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dt DESC) AS INTEGER) AS pos, dt, day_count FROM ({ACTIVE_DEVICE_COUNTS_SQL})
WHERE dt BETWEEN DATE '2026-04-10' - 9 AND DATE '2026-04-10'
"""

WEEKLY_ACTIVE_TREND_SQL = f"""
WITH l AS (SELECT * FROM ({ACTIVE_DEVICE_COUNTS_SQL}) WHERE dt <= DATE '2026-04-10' ORDER BY dt DESC LIMIT 63),
     k AS (SELECT * FROM l WHERE is_weekend OR dt = (SELECT max(dt) FROM l))
SELECT CAST(row_number() OVER (ORDER BY dt DESC) AS INTEGER) AS pos, dt, wk_count FROM k
"""

MONTHLY_ACTIVE_TREND_SQL = f"""
WITH l AS (SELECT * FROM ({ACTIVE_DEVICE_COUNTS_SQL}) WHERE dt <= DATE '2026-04-10' ORDER BY dt DESC LIMIT 270),
     k AS (SELECT * FROM l WHERE is_monthend OR dt = (SELECT max(dt) FROM l))
SELECT CAST(row_number() OVER (ORDER BY dt DESC) AS INTEGER) AS pos, dt, mn_count FROM k
"""

HOURLY_FIRST_VISITS_SQL = """
WITH g AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM game_records),
     r AS (SELECT value ->> '$.common.game_name' AS game_name, value ->> '$.common.mid' AS mid,
                  make_timestamp(CAST(value ->> '$.ts' AS BIGINT) * 1000) AS ts
           FROM g WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT')
             AND length(value ->> '$.common.mid') > 0 AND length(value ->> '$.common.game_name') > 0),
     k AS (SELECT game_name, CAST(ts AS DATE) AS dt, mid, min(ts) AS ts FROM r GROUP BY 1, 2, 3)
SELECT CAST(h AS INTEGER) AS hr,
       (SELECT count(*) FROM k WHERE dt = DATE '2026-04-10' AND hour(ts) = h) AS today,
       (SELECT count(*) FROM k WHERE dt = DATE '2026-04-09' AND hour(ts) = h) AS yesterday
FROM range(24) t(h)
"""

CONVERSION_FUNNEL_SQL = """
WITH visits AS (SELECT CAST(server_time AS DATE) AS dt, count(DISTINCT mid) AS visitors FROM app_events GROUP BY 1),
     ords AS (SELECT create_date AS dt, count(DISTINCT user_id) AS order_users FROM orders_enriched GROUP BY 1),
     pays AS (SELECT CAST(try_strptime(value ->> '$.data.operate_time', '%Y-%m-%d %H:%M:%S') AS DATE) AS dt,
                     count(DISTINCT TRY_CAST(value ->> '$.data.user_id' AS BIGINT)) AS pay_users
              FROM (SELECT DISTINCT ON (seq) * FROM db_changes WHERE topic = 'maxwell')
              WHERE json_valid(value) AND value ->> '$.table' = 'order_info' AND value ->> '$.type' = 'update'
                AND value ->> '$.data.order_status' = '1002' GROUP BY 1),
     d AS (SELECT dt FROM visits UNION SELECT dt FROM ords UNION SELECT dt FROM pays)
SELECT d.dt, coalesce(visitors, 0) AS visitors, coalesce(order_users, 0) AS order_users, coalesce(pay_users, 0) AS pay_users,
       CASE WHEN coalesce(visitors, 0) = 0 THEN NULL ELSE coalesce(order_users, 0) / visitors END AS visit_to_order,
       CASE WHEN coalesce(order_users, 0) = 0 THEN NULL ELSE coalesce(pay_users, 0) / order_users END AS order_to_pay
FROM d LEFT JOIN visits USING (dt) LEFT JOIN ords USING (dt) LEFT JOIN pays USING (dt) WHERE d.dt IS NOT NULL
"""

ACTIVE_TOTALS_SQL = f"""
WITH r AS (SELECT * FROM ({ACTIVE_DEVICE_COUNTS_SQL}) WHERE dt = DATE '2026-04-10')
SELECT 'day' AS period, day_count AS total, is_weekend, is_monthend FROM r
UNION ALL SELECT 'week', wk_count, is_weekend, is_monthend FROM r
UNION ALL SELECT 'month', mn_count, is_weekend, is_monthend FROM r
"""

RETENTION_MATRIX_SQL = f"""
SELECT create_date, max(new_mid_count) AS new_mid_count,
       coalesce(max(retention_ratio) FILTER (WHERE retention_day = 1), 0) AS d1,
       coalesce(max(retention_ratio) FILTER (WHERE retention_day = 2), 0) AS d2,
       coalesce(max(retention_ratio) FILTER (WHERE retention_day = 3), 0) AS d3,
       coalesce(max(retention_ratio) FILTER (WHERE retention_day = 4), 0) AS d4,
       coalesce(max(retention_ratio) FILTER (WHERE retention_day = 5), 0) AS d5,
       coalesce(max(retention_ratio) FILTER (WHERE retention_day = 6), 0) AS d6
FROM ({RETENTION_RATES_SQL}) GROUP BY create_date
"""
