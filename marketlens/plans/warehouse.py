"""Order warehouse queries over the shop's change log (``db_changes``)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import order_repair, order_store
from marketlens.operators import warehouse as wh
from marketlens.session import checkpoint_root, work_dir
from marketlens.sources import files
from marketlens.sources.tables import read_table

AS_OF = "2026-04-10"


SKU_DIMENSIONS = ["sku_info", "spu_info", "base_trademark", "base_category3"]
BUYER_DIMENSIONS = ["base_province", "user_info"]


def _changes(spark: SparkSession, root: str, facts: list[str], dims: list[str] | None = None) -> DataFrame:
    """Routed changes of the named tables, for queries that read them once."""
    return wh.route_maxwell(read_table(spark, root, "db_changes"), facts, dims or [])


def _routed(spark: SparkSession, root: str, facts: list[str], dims: list[str]) -> DataFrame:
    """The same, parsed once and stored in the shared folder with one folder for each topic.

    Every later step reads the folders of its own topics only.
    """
    path = f"{work_dir(spark, 'routed')}/changes"
    routed = _changes(spark, root, facts, dims)
    wh.store_topics(routed, path)
    return spark.read.schema(routed.schema).parquet(path).select(routed.columns)


def _current(routed: DataFrame) -> DataFrame:
    """The dimension snapshot of this run, written once and shared by every dimension join."""
    checkpoint_root(routed.sparkSession)
    return wh.current_dimensions(routed).checkpoint(eager=True)


def route_db_changes(spark: SparkSession, root: str) -> DataFrame:
    return wh.route_maxwell(read_table(spark, root, "db_changes"))


def route_canal_changes(spark: SparkSession, root: str) -> DataFrame:
    return wh.route_canal(read_table(spark, root, "db_changes"))


def current_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return wh.current_dimensions(wh.route_maxwell(read_table(spark, root, "db_changes")))


def sku_dimension(spark: SparkSession, root: str) -> DataFrame:
    return wh.sku_dimension(current_dimensions(spark, root))


def user_dimension(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return wh.user_dimension(current_dimensions(spark, root), as_of)


def order_info_enriched(spark: SparkSession, root: str) -> DataFrame:
    routed = _routed(spark, root, ["order_info"], BUYER_DIMENSIONS)
    current = _current(routed)
    return wh.enrich_orders(wh.order_rows(routed), current, wh.user_dimension(current, AS_OF))


def dated_orders(spark: SparkSession, root: str) -> DataFrame:
    """Plain order rows with their UTC date, for results that need no dimension."""
    return wh.order_rows(_changes(spark, root, ["order_info"])).withColumn("create_date", F.to_date("create_time"))


def order_detail_enriched(spark: SparkSession, root: str) -> DataFrame:
    routed = _routed(spark, root, ["order_detail"], SKU_DIMENSIONS)
    return wh.enrich_order_details(wh.detail_rows(routed), wh.sku_dimension(_current(routed)))


def _enriched(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Enriched orders and enriched order lines."""
    routed = _routed(spark, root, wh.FACT_TABLES, wh.DIMENSION_TABLES)
    current = _current(routed)
    orders = wh.enrich_orders(wh.order_rows(routed), current, wh.user_dimension(current, AS_OF))
    return orders, wh.enrich_order_details(wh.detail_rows(routed), wh.sku_dimension(current))


def order_wide(spark: SparkSession, root: str) -> DataFrame:
    return wh.order_wide(*_enriched(spark, root))


def daily_order_load(spark: SparkSession, root: str, known_buyers: DataFrame | None = None, store: str | None = None,
                     days: list[date] | None = None) -> DataFrame:
    """Load orders into the day tables of ``store`` and report new and returning buyers of every stored day.

    ``days`` limits the load to some dates, whose stored rows it replaces; ``known_buyers`` has the ``user_id`` of
    buyers from before the log. Without ``store`` the load starts with a new, empty one.
    """
    store = store or work_dir(spark, "order-store")
    orders, details = _enriched(spark, root)
    order_store.load(orders, wh.order_wide(orders, details), store, days)
    return order_store.daily_buyers(spark, store, known_buyers)


def order_warehouse_repair(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add the order lines that the stored wide table lacks, and report each day's gaps between orders and lines.

    The streamed warehouse fills ``wide`` under ``store``; without it, all lines go to a new folder. Orders that get lines
    here have their payment shares stored anew in ``payment_shares``, where the latest version of a line counts. The
    figures go to the collection ``daily_gaps``. A second run adds nothing and reports the same.
    """
    store = store or work_dir(spark, "order-repair")
    routed = _routed(spark, root, wh.FACT_TABLES, wh.DIMENSION_TABLES)
    current, orders, details = _current(routed), wh.order_rows(routed), wh.detail_rows(routed)
    wide = wh.order_wide(wh.enrich_orders(orders, current, wh.user_dimension(current, AS_OF)),
                         wh.enrich_order_details(details, wh.sku_dimension(current)))
    added = files.append_new(wide, f"{store}/wide", ["detail_id"], ["dt"]).select("order_id").distinct()
    concerned = order_repair.lost_lines(orders, details).select("order_id").union(added).distinct()
    lines = spark.read.schema(wide.schema).parquet(f"{store}/wide").join(concerned, "order_id", "left_semi")
    shares = wh.allocate_payment(lines).select("detail_id", "order_id", "dt", "amount", "final_detail_amount").checkpoint()
    anew = shares.join(added, "order_id", "left_semi").withColumn("stored_at", F.current_timestamp())
    files.index_by_day(anew, f"{store}/payment_shares", "detail_id", "dt", "stored_at")
    files.replace_collection(order_repair.daily_gaps(orders, details, shares), store, "daily_gaps")
    return files.read_collection(spark, store, "daily_gaps")


def order_payment_allocation(spark: SparkSession, root: str) -> DataFrame:
    routed = _routed(spark, root, wh.FACT_TABLES, SKU_DIMENSIONS)
    lines = wh.payable_lines(wh.order_rows(routed), wh.detail_rows(routed), wh.sku_dimension(_current(routed)))
    return wh.allocate_payment(lines).select(
        "detail_id", "order_id", "sku_id", "tm_id", "tm_name", "amount", "final_detail_amount")


def brand_revenue(spark: SparkSession, root: str) -> DataFrame:
    """What each brand earned after order-level discounts and freight."""
    return wh.brand_revenue(order_payment_allocation(spark, root))


def sales_cube(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily sales at every level of province, brand, category and buyer age group, kept by day under ``store``.

    The days loaded replace those stored before. Without ``store`` the cube goes to a new folder.
    """
    cube = wh.sales_cube(wh.allocate_payment(order_wide(spark, root)))
    return files.replace_days(cube, store or f"{work_dir(spark, 'sales-cube')}/table").select(cube.columns)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    routed = _routed(spark, root, ["order_detail"], SKU_DIMENSIONS)
    skus = wh.sku_dimension(_current(routed))
    return wh.category_revenue(wh.enrich_order_details(wh.detail_rows(routed), skus), skus)


def daily_gmv(spark: SparkSession, root: str) -> DataFrame:
    return wh.daily_gmv(dated_orders(spark, root))


def quarterly_gmv(spark: SparkSession, root: str) -> DataFrame:
    return wh.quarterly_gmv(daily_gmv(spark, root))


def province_gmv(spark: SparkSession, root: str) -> DataFrame:
    return wh.province_gmv(order_info_enriched(spark, root))


def buyer_breakdown(spark: SparkSession, root: str, day: str = "2026-02-26", keyword: str = "2L") -> DataFrame:
    return wh.buyer_breakdown(order_wide(spark, root), day, keyword)


def order_lines_as_of_dimensions(spark: SparkSession, root: str) -> DataFrame:
    dims = ["sku_info", "base_trademark", "base_category3"]
    return wh.order_lines_as_of_dimensions(_routed(spark, root, ["order_detail"], dims))


def frequent_sku_sets(spark: SparkSession, root: str, min_support: float = 0.001) -> DataFrame:
    return wh.frequent_sku_sets(wh.detail_rows(_changes(spark, root, ["order_detail"])), min_support)


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_DIMS = "('base_province', 'user_info', 'sku_info', 'base_trademark', 'base_category3', 'spu_info')"

ROUTE_DB_CHANGES_SQL = f"""
WITH ch AS (SELECT DISTINCT ON (seq) seq, value FROM db_changes WHERE topic = 'maxwell' ORDER BY seq),
     r AS (SELECT seq, value ->> '$.table' AS tbl, value ->> '$.type' AS op, TRY_CAST(value ->> '$.ts' AS BIGINT) AS ts,
                  value -> '$.data' AS data
           FROM ch WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT seq, 'ods_' || tbl AS out_topic, op, make_timestamp(ts * 1000000) AS change_time, CAST(data AS VARCHAR) AS data
FROM r
WHERE json_type(data) = 'OBJECT' AND len(json_keys(data)) > 0
  AND ((tbl IN ('order_info', 'order_detail') AND op = 'insert') OR tbl IN {_DIMS})
"""

_ROUTED = ROUTE_DB_CHANGES_SQL.replace("CAST(data AS VARCHAR) AS data", "data")

_CURRENT = f"""
(SELECT substr(out_topic, 5) AS dim_table,
        CASE WHEN out_topic = 'ods_base_trademark' THEN data ->> '$.tm_id' ELSE data ->> '$.id' END AS id,
        seq, op = 'delete' AS deleted, data
 FROM ({_ROUTED}) WHERE substr(out_topic, 5) IN {_DIMS}
 QUALIFY row_number() OVER (PARTITION BY dim_table, id ORDER BY seq DESC) = 1)
"""

_SKU = f"""
(SELECT TRY_CAST(s.id AS BIGINT) AS sku_id, TRY_CAST(s.data ->> '$.spu_id' AS BIGINT) AS spu_id,
        TRY_CAST(s.data ->> '$.price' AS DECIMAL(18, 2)) AS price, s.data ->> '$.sku_name' AS sku_name,
        TRY_CAST(s.data ->> '$.tm_id' AS BIGINT) AS tm_id, TRY_CAST(s.data ->> '$.category3_id' AS BIGINT) AS category3_id
 FROM {_CURRENT} s WHERE s.dim_table = 'sku_info' AND s.id IS NOT NULL)
"""

SKU_DIMENSION_SQL = f"""
WITH cur AS {_CURRENT}, sku AS {_SKU}
SELECT sku.sku_id, sku.spu_id, spu.data ->> '$.spu_name' AS spu_name, sku.price, sku.sku_name, sku.tm_id,
       tm.data ->> '$.tm_name' AS tm_name, sku.category3_id, c3.data ->> '$.name' AS category3_name
FROM sku
LEFT JOIN cur spu ON spu.dim_table = 'spu_info' AND TRY_CAST(spu.id AS BIGINT) = sku.spu_id
LEFT JOIN cur tm ON tm.dim_table = 'base_trademark' AND TRY_CAST(tm.id AS BIGINT) = sku.tm_id
LEFT JOIN cur c3 ON c3.dim_table = 'base_category3' AND TRY_CAST(c3.id AS BIGINT) = sku.category3_id
"""

_ORDERS = f"""
(SELECT TRY_CAST(data ->> '$.id' AS BIGINT) AS order_id, TRY_CAST(data ->> '$.user_id' AS BIGINT) AS user_id,
        TRY_CAST(data ->> '$.province_id' AS BIGINT) AS province_id, data ->> '$.order_status' AS order_status,
        try_strptime(data ->> '$.create_time', '%Y-%m-%d %H:%M:%S') AS create_time,
        TRY_CAST(data ->> '$.original_total_amount' AS DECIMAL(18, 2)) AS original_total_amount,
        TRY_CAST(data ->> '$.benefit_reduce_amount' AS DECIMAL(18, 2)) AS benefit_reduce_amount,
        TRY_CAST(data ->> '$.feight_fee' AS DECIMAL(18, 2)) AS feight_fee,
        TRY_CAST(data ->> '$.final_total_amount' AS DECIMAL(18, 2)) AS final_total_amount
 FROM ({_ROUTED}) WHERE out_topic = 'ods_order_info' AND op = 'insert' AND TRY_CAST(data ->> '$.id' AS BIGINT) IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY TRY_CAST(data ->> '$.id' AS BIGINT) ORDER BY seq) = 1)
"""

_DETAILS = f"""
(SELECT TRY_CAST(data ->> '$.id' AS BIGINT) AS detail_id, TRY_CAST(data ->> '$.order_id' AS BIGINT) AS order_id,
        TRY_CAST(data ->> '$.sku_id' AS BIGINT) AS sku_id, data ->> '$.sku_name' AS sku_name,
        TRY_CAST(data ->> '$.order_price' AS DECIMAL(18, 2)) AS order_price,
        TRY_CAST(data ->> '$.sku_num' AS BIGINT) AS sku_num
 FROM ({_ROUTED}) WHERE out_topic = 'ods_order_detail' AND op = 'insert' AND TRY_CAST(data ->> '$.id' AS BIGINT) IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY TRY_CAST(data ->> '$.id' AS BIGINT) ORDER BY seq) = 1)
"""

_USERS = f"""
(SELECT TRY_CAST(id AS BIGINT) AS user_id, age,
        CASE WHEN age IS NULL THEN NULL WHEN age < 20 THEN 'under 20' WHEN age <= 30 THEN '20 to 30' ELSE 'over 30' END
          AS age_group,
        CASE g WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' END AS gender_name
 FROM (SELECT id, data ->> '$.gender' AS g,
              CAST(date_diff('day', CASE WHEN regexp_full_match(data ->> '$.birthday', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN CAST(try_strptime(data ->> '$.birthday', '%Y-%m-%d') AS DATE) END, DATE '2026-04-10') // 365 AS INTEGER)
                AS age
       FROM {_CURRENT} WHERE dim_table = 'user_info'))
"""

ORDER_INFO_ENRICHED_SQL = f"""
WITH cur AS {_CURRENT}, o AS {_ORDERS}, u AS {_USERS},
     firsts AS (SELECT order_id FROM o QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time, order_id) = 1)
SELECT o.order_id, o.user_id, o.province_id, o.order_status, o.create_time, CAST(o.create_time AS DATE) AS create_date,
       CAST(hour(o.create_time) AS INTEGER) AS create_hour, p.data ->> '$.name' AS province_name,
       p.data ->> '$.area_code' AS province_area_code, p.data ->> '$.iso_code' AS province_iso_code,
       u.age_group AS user_age_group, u.gender_name AS user_gender, o.original_total_amount, o.benefit_reduce_amount,
       o.feight_fee, o.final_total_amount, o.order_id IN (SELECT order_id FROM firsts) AS is_first_order
FROM o LEFT JOIN cur p ON p.dim_table = 'base_province' AND TRY_CAST(p.id AS BIGINT) = o.province_id
LEFT JOIN u ON u.user_id = o.user_id
"""

ORDER_DETAIL_ENRICHED_SQL = f"""
WITH cur AS {_CURRENT}, d AS {_DETAILS}, s AS ({SKU_DIMENSION_SQL.replace("WITH cur AS " + _CURRENT + ", sku AS", "WITH sku AS")})
SELECT d.detail_id, d.order_id, d.sku_id, d.sku_name, d.order_price, d.sku_num, s.spu_id, s.spu_name, s.tm_id,
       s.tm_name, s.category3_id, s.category3_name
FROM d LEFT JOIN s USING (sku_id)
"""

_WIDE = f"""
(SELECT d.detail_id, d.order_id, d.sku_price, d.sku_num, d.sku_id, d.tm_id, d.tm_name, o.original_total_amount,
        o.final_total_amount
 FROM (SELECT detail_id, order_id, sku_id, order_price AS sku_price, sku_num, tm_id, tm_name
       FROM ({ORDER_DETAIL_ENRICHED_SQL})) d
 JOIN {_ORDERS} o USING (order_id))
"""

ORDER_PAYMENT_ALLOCATION_SQL = f"""
WITH w AS {_WIDE},
     a AS (SELECT *, CAST(sku_price * 100 AS HUGEINT) * sku_num AS amt, CAST(original_total_amount * 100 AS HUGEINT) AS orig,
                  CAST(final_total_amount * 100 AS HUGEINT) AS fin FROM w),
     b AS (SELECT *, CASE WHEN orig = 0 THEN NULL
                          ELSE sign(fin * amt) * sign(orig) * ((2 * abs(fin * amt) + abs(orig)) // (2 * abs(orig))) END AS prop,
                  sum(amt) OVER (PARTITION BY order_id ORDER BY detail_id ROWS UNBOUNDED PRECEDING) AS running
           FROM a),
     c AS (SELECT *, coalesce(sum(prop) OVER (PARTITION BY order_id ORDER BY detail_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS given,
                  min(CASE WHEN running = orig THEN detail_id END) OVER (PARTITION BY order_id) AS hit
           FROM b)
SELECT detail_id, order_id, sku_id, tm_id, tm_name, CAST(sku_price * sku_num AS DECIMAL(18, 2)) AS amount,
       CAST(CAST(CASE WHEN detail_id = hit THEN fin - given WHEN detail_id > hit THEN 0 ELSE prop END AS DECIMAL(20, 0))
            * 0.01 AS DECIMAL(18, 2)) AS final_detail_amount
FROM c
"""

BRAND_REVENUE_SQL = f"""
SELECT tm_id, tm_name, CAST(sum(final_detail_amount) AS DECIMAL(18, 2)) AS amount FROM ({ORDER_PAYMENT_ALLOCATION_SQL}) GROUP BY tm_id, tm_name
"""

SALES_CUBE_SQL = f"""
WITH l AS (SELECT o.create_date AS dt, o.province_id, d.tm_id, d.category3_id, o.user_age_group, o.order_id, o.user_id, d.sku_num,
                  a.final_detail_amount
           FROM ({ORDER_PAYMENT_ALLOCATION_SQL}) a JOIN ({ORDER_DETAIL_ENRICHED_SQL}) d USING (detail_id)
           JOIN ({ORDER_INFO_ENRICHED_SQL}) o ON o.order_id = d.order_id)
SELECT concat_ws(',', CASE WHEN grouping(province_id) = 0 THEN 'province_id' END, CASE WHEN grouping(tm_id) = 0 THEN 'tm_id' END,
                 CASE WHEN grouping(category3_id) = 0 THEN 'category3_id' END,
                 CASE WHEN grouping(user_age_group) = 0 THEN 'user_age_group' END) AS level,
       dt, province_id, tm_id, category3_id, user_age_group, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS quantity, CAST(coalesce(sum(final_detail_amount), 0) AS DECIMAL(18, 2)) AS amount
FROM l GROUP BY dt, CUBE (province_id, tm_id, category3_id, user_age_group)
"""

CATEGORY_REVENUE_SQL = f"""
SELECT category3_name, CAST(sum(order_price * sku_num) AS DECIMAL(18, 2)) AS amount FROM ({ORDER_DETAIL_ENRICHED_SQL})
WHERE sku_id IN (SELECT sku_id FROM ({SKU_DIMENSION_SQL})) GROUP BY category3_name
"""

DAILY_GMV_SQL = f"""
SELECT create_date AS dt, count(*) AS gmv_count, CAST(sum(final_total_amount) AS DECIMAL(18, 2)) AS gmv_amount
FROM ({ORDER_INFO_ENRICHED_SQL}) GROUP BY create_date
"""

PROVINCE_GMV_SQL = f"""
SELECT province_name, CAST(sum(final_total_amount) AS DECIMAL(18, 2)) AS gmv, count(*) AS orders FROM ({ORDER_INFO_ENRICHED_SQL})
GROUP BY province_name
"""

CURRENT_DIMENSIONS_SQL = f"SELECT dim_table, id, seq, deleted FROM {_CURRENT}"

USER_DIMENSION_SQL = f"""
WITH u AS (SELECT TRY_CAST(id AS BIGINT) AS user_id, data ->> '$.user_level' AS user_level,
                  CASE WHEN regexp_full_match(data ->> '$.birthday', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN CAST(try_strptime(data ->> '$.birthday', '%Y-%m-%d') AS DATE) END AS birthday,
                  data ->> '$.gender' AS g
           FROM {_CURRENT} WHERE dim_table = 'user_info'),
     a AS (SELECT *, CAST(date_diff('day', birthday, DATE '2026-04-10') // 365 AS INTEGER) AS age FROM u)
SELECT user_id, user_level, birthday, age,
       CASE WHEN age IS NULL THEN NULL WHEN age < 20 THEN 'under 20' WHEN age <= 30 THEN '20 to 30' ELSE 'over 30' END
         AS age_group,
       CASE g WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' END AS gender_name
FROM a
"""

ROUTE_CANAL_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, value FROM db_changes WHERE topic = 'canal' ORDER BY seq),
     r AS (SELECT seq, value ->> '$.table' AS tbl, CAST(value -> '$.data' AS JSON[]) AS rows FROM c
           WHERE json_valid(value) AND value ->> '$.type' = 'INSERT' AND json_type(value, '$.data') = 'ARRAY')
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, 'ods_' || tbl AS out_topic FROM r, range(1, len(rows) + 1) t(pos)
"""

QUARTERLY_GMV_SQL = f"""
SELECT CAST(year(dt) AS VARCHAR) || 'Q' || CAST(quarter(dt) AS VARCHAR) AS quarter, CAST(sum(gmv_count) AS BIGINT) AS gmv_count,
       CAST(sum(gmv_amount) AS DECIMAL(18, 2)) AS gmv_amount
FROM ({DAILY_GMV_SQL}) GROUP BY 1
"""

ORDER_LINES_AS_OF_DIMENSIONS_SQL = f"""
WITH r AS ({_ROUTED}),
     lines AS (SELECT seq, TRY_CAST(data ->> '$.id' AS BIGINT) AS detail_id, TRY_CAST(data ->> '$.sku_id' AS BIGINT) AS sku_id
               FROM r WHERE out_topic = 'ods_order_detail' AND op = 'insert' AND TRY_CAST(data ->> '$.id' AS BIGINT) IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY TRY_CAST(data ->> '$.id' AS BIGINT) ORDER BY seq) = 1),
     sku AS (SELECT TRY_CAST(data ->> '$.id' AS BIGINT) AS k, seq, data ->> '$.sku_name' AS sku_name,
                    TRY_CAST(data ->> '$.price' AS DECIMAL(18, 2)) AS price, TRY_CAST(data ->> '$.tm_id' AS BIGINT) AS tm_id,
                    TRY_CAST(data ->> '$.category3_id' AS BIGINT) AS category3_id
             FROM r WHERE out_topic = 'ods_sku_info' AND data ->> '$.id' IS NOT NULL),
     tm AS (SELECT TRY_CAST(data ->> '$.tm_id' AS BIGINT) AS k, seq, data ->> '$.tm_name' AS tm_name
            FROM r WHERE out_topic = 'ods_base_trademark' AND data ->> '$.tm_id' IS NOT NULL),
     c3 AS (SELECT TRY_CAST(data ->> '$.id' AS BIGINT) AS k, seq, data ->> '$.name' AS name
            FROM r WHERE out_topic = 'ods_base_category3' AND data ->> '$.id' IS NOT NULL),
     a AS (SELECT l.seq, l.detail_id, l.sku_id, s.sku_name, s.price, s.tm_id, s.category3_id
           FROM lines l ASOF LEFT JOIN sku s ON s.k = l.sku_id AND s.seq < l.seq),
     b AS (SELECT a.*, t.tm_name FROM a ASOF LEFT JOIN tm t ON t.k = a.tm_id AND t.seq < a.seq),
     c AS (SELECT b.*, x.name AS category3_name FROM b ASOF LEFT JOIN c3 x ON x.k = b.category3_id AND x.seq < b.seq)
SELECT detail_id, sku_id, sku_name AS sku_name_then, price AS price_then, tm_id, tm_name AS tm_name_then, category3_id,
       category3_name AS category3_name_then
FROM c
"""

SKU_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, sku_id FROM {_DETAILS} WHERE sku_id IS NOT NULL),
     n AS (SELECT count(DISTINCT order_id) AS n FROM b),
     s1 AS (SELECT [sku_id] AS items, 1 AS size, count(*) AS freq FROM b GROUP BY sku_id),
     s2 AS (SELECT [x.sku_id, y.sku_id] AS items, 2 AS size, count(*) AS freq FROM b x JOIN b y
            ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY x.sku_id, y.sku_id)
SELECT items, size, freq FROM (SELECT * FROM s1 UNION ALL SELECT * FROM s2), n
WHERE freq >= greatest(1, ceil(0.001 * n.n))
"""

ORDER_WIDE_KEYS_SQL = f"""
SELECT d.detail_id, d.order_id, o.user_id, d.sku_price, d.sku_num, o.create_time, CAST(o.create_time AS DATE) AS dt,
       CAST(hour(o.create_time) AS INTEGER) AS hr, d.tm_id, d.tm_name
FROM (SELECT detail_id, order_id, order_price AS sku_price, sku_num, tm_id, tm_name FROM ({ORDER_DETAIL_ENRICHED_SQL})) d
JOIN {_ORDERS} o USING (order_id)
"""

BUYER_BREAKDOWN_SQL = f"""
WITH w AS (SELECT o.user_age_group, o.user_gender, d.order_price * d.sku_num AS amount
           FROM ({ORDER_DETAIL_ENRICHED_SQL}) d JOIN ({ORDER_INFO_ENRICHED_SQL}) o USING (order_id)
           WHERE o.create_date = DATE '2026-02-26' AND contains(lower(d.sku_name), '2l')),
     f AS (SELECT 'age_group' AS facet, user_age_group AS value, sum(amount) AS amount FROM w GROUP BY 2
           UNION ALL SELECT 'gender', user_gender, sum(amount) FROM w GROUP BY 2)
SELECT facet, value, CAST(amount AS DECIMAL(18, 2)) AS amount,
       CASE WHEN sum(amount) OVER (PARTITION BY facet) = 0 THEN NULL
            ELSE CAST(100 * amount / sum(amount) OVER (PARTITION BY facet) AS DOUBLE) END AS percent
FROM f
"""
