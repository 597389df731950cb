"""The order warehouse built from the shop database's change log.

Change records arrive in two envelopes: one record per row with a JSON object
``data`` (``maxwell``) and one record per statement with an array of rows
(``canal``). Routing keeps the records the warehouse uses and carries the
operation and log position, so deletes and ordering survive. Dimensions are
the last write per key; facts are enriched by joins to the current
dimensions; order lines are joined to orders and each order's payment is
allocated over its lines to the cent.

Every step is a DataFrame transformation. Latest-per-key uses aggregation
(``max_by``/``min_by``), which combines map-side and is not hurt by a hot key;
joins are plain equi-joins so adaptive execution can broadcast a small
dimension or split a skewed partition at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.money import MONEY, from_cents, money, share_cents, to_cents
from marketlens.functions.times import strict_date, wall_clock_to_ts

FACT_TABLES = ["order_info", "order_detail"]
DIMENSION_TABLES = ["base_province", "user_info", "sku_info", "base_trademark", "base_category3", "spu_info"]


# ---------------------------------------------------------------- routing

def route_maxwell(changes: DataFrame, facts: list[str] | None = None, dims: list[str] | None = None) -> DataFrame:
    """Row-level change records routed to ``ods_<table>``.

    Keeps inserts of the fact tables and every operation on the dimension
    tables, when ``data`` is a non-empty object. Returns
    ``seq, out_topic, op, change_time, data`` with ``data`` as JSON text.
    """
    facts = FACT_TABLES if facts is None else facts
    dims = DIMENSION_TABLES if dims is None else dims
    rec = (changes.where(F.col("topic") == "maxwell")
           .select("seq", "value")
           .dropDuplicates(["seq"])
           .select("seq", F.from_json("value", "`table` string, type string, ts bigint, data string").alias("r"),
                   F.json_object_keys("value").alias("_keys")))
    table, op, data = F.col("r.table"), F.col("r.type"), F.col("r.data")
    keep = (F.col("_keys").isNotNull()
            & (F.size(F.json_object_keys(data)) > 0)
            & ((table.isin(facts) & (op == "insert")) | table.isin(dims)))
    return rec.where(keep).select(
        "seq",
        F.concat(F.lit("ods_"), table).alias("out_topic"),
        op.alias("op"),
        F.timestamp_seconds(F.col("r.ts")).alias("change_time"),
        data.alias("data"),
    )


def store_topics(routed: DataFrame, path: str) -> None:
    """Write routed changes with one folder for each topic, so that a reader of one topic skips the others."""
    routed.write.partitionBy("out_topic").parquet(path)


def route_canal(changes: DataFrame) -> DataFrame:
    """Inserted rows of statement-level change records, one per array element."""
    rec = (changes.where(F.col("topic") == "canal")
           .select("seq", "value")
           .dropDuplicates(["seq"])
           .select("seq", F.from_json("value", "`table` string, type string, data array<string>").alias("r")))
    return (rec.where(F.col("r.type") == "INSERT")
            .select("seq", F.concat(F.lit("ods_"), F.col("r.table")).alias("out_topic"),
                    F.posexplode("r.data").alias("pos", "data"))
            .select("seq", F.col("pos").cast("int").alias("pos"), "out_topic", "data"))


# ---------------------------------------------------------------- dimensions

def _dim_key(table: Column, data: Column) -> Column:
    return F.when(table == "base_trademark", F.get_json_object(data, "$.tm_id")).otherwise(
        F.get_json_object(data, "$.id"))


def current_dimensions(routed: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Last write wins per dimension key, by log position.

    Deleted keys are kept with ``deleted = true`` so facts still resolve.
    Returns ``dim_table, id, seq, deleted, data``.
    """
    dims = dims or DIMENSION_TABLES
    rows = (routed.withColumn("dim_table", F.substring(F.col("out_topic"), 5, 1 << 20))
            .where(F.col("dim_table").isin(dims))
            .withColumn("id", _dim_key(F.col("dim_table"), F.col("data")))
            .where(F.col("id").isNotNull()))
    last = rows.groupBy("dim_table", "id").agg(F.max_by(F.struct("seq", "op", "data"), "seq").alias("v"))
    return last.select("dim_table", "id", F.col("v.seq").alias("seq"),
                       (F.col("v.op") == "delete").alias("deleted"), F.col("v.data").alias("data"))


def _dim(current: DataFrame, table: str, fields: str) -> DataFrame:
    return (current.where(F.col("dim_table") == table)
            .select(F.col("id"), F.from_json("data", fields).alias("d")))


def sku_dimension(current: DataFrame) -> DataFrame:
    """Each current SKU with its product family, brand and category names."""
    sku = _dim(current, "sku_info", "spu_id string, price string, sku_name string, tm_id string, category3_id string")
    sku = sku.select(
        F.col("id").try_cast("bigint").alias("sku_id"),
        F.col("d.spu_id").try_cast("bigint").alias("spu_id"),
        money(F.col("d.price")).alias("price"),
        F.col("d.sku_name").alias("sku_name"),
        F.col("d.tm_id").try_cast("bigint").alias("tm_id"),
        F.col("d.category3_id").try_cast("bigint").alias("category3_id"),
    )
    spu = _dim(current, "spu_info", "spu_name string").select(
        F.col("id").try_cast("bigint").alias("spu_id"), F.col("d.spu_name").alias("spu_name"))
    tm = _dim(current, "base_trademark", "tm_name string").select(
        F.col("id").try_cast("bigint").alias("tm_id"), F.col("d.tm_name").alias("tm_name"))
    c3 = _dim(current, "base_category3", "name string").select(
        F.col("id").try_cast("bigint").alias("category3_id"), F.col("d.name").alias("category3_name"))
    out = sku.join(spu, "spu_id", "left").join(tm, "tm_id", "left").join(c3, "category3_id", "left")
    return out.select("sku_id", "spu_id", "spu_name", "price", "sku_name", "tm_id", "tm_name",
                      "category3_id", "category3_name")


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), F.lit(None))
            .when(age < 20, "under 20").when(age <= 30, "20 to 30").otherwise("over 30"))


def gender_name(code: Column) -> Column:
    return F.when(code == "M", "male").when(code == "F", "female")


def user_dimension(current: DataFrame, as_of: str = "2026-04-10") -> DataFrame:
    """Current users with birthday, whole-year age (days div 365), band and gender name."""
    u = _dim(current, "user_info", "user_level string, birthday string, gender string")
    birthday = strict_date(F.col("d.birthday"))
    out = (u.select(F.col("id").try_cast("bigint").alias("user_id"), F.col("d.user_level").alias("user_level"),
                    birthday.alias("birthday"), F.col("d.gender").alias("_g"))
           .withColumn("_days", F.datediff(F.lit(as_of).cast("date"), F.col("birthday")))
           .withColumn("age", F.expr("_days div 365").cast("int")))
    return out.select("user_id", "user_level", "birthday", "age", age_band(F.col("age")).alias("age_group"),
                      gender_name(F.col("_g")).alias("gender_name"))


# ---------------------------------------------------------------- facts

ORDER_FIELDS = ("id string, user_id string, province_id string, order_status string, create_time string, "
                "operate_time string, final_total_amount string, benefit_reduce_amount string, "
                "original_total_amount string, feight_fee string")
DETAIL_FIELDS = ("id string, order_id string, sku_id string, sku_name string, order_price string, sku_num string, "
                 "create_time string")


def _first_insert(routed: DataFrame, topic: str, fields: str) -> DataFrame:
    """Parsed inserts of one fact table; an id inserted twice counts once (lowest seq)."""
    rows = (routed.where((F.col("out_topic") == topic) & (F.col("op") == "insert"))
            .select("seq", "change_time", F.from_json("data", fields).alias("d"))
            .withColumn("_id", F.col("d.id").try_cast("bigint"))
            .where(F.col("_id").isNotNull()))
    first = rows.groupBy("_id").agg(F.min_by(F.struct("seq", "change_time", "d"), "seq").alias("v"))
    return first.select(F.col("v.seq").alias("seq"), F.col("v.change_time").alias("change_time"),
                        F.col("v.d").alias("d"))


def order_rows(routed: DataFrame) -> DataFrame:
    """Typed order inserts with their log position and change time."""
    o = _first_insert(routed, "ods_order_info", ORDER_FIELDS)
    ct = wall_clock_to_ts(F.col("d.create_time"))
    return o.select(
        "seq", "change_time",
        F.col("d.id").try_cast("bigint").alias("order_id"),
        F.col("d.user_id").try_cast("bigint").alias("user_id"),
        F.col("d.province_id").try_cast("bigint").alias("province_id"),
        F.col("d.order_status").alias("order_status"),
        ct.alias("create_time"),
        money(F.col("d.original_total_amount")).alias("original_total_amount"),
        money(F.col("d.benefit_reduce_amount")).alias("benefit_reduce_amount"),
        money(F.col("d.feight_fee")).alias("feight_fee"),
        money(F.col("d.final_total_amount")).alias("final_total_amount"),
    )


def detail_rows(routed: DataFrame) -> DataFrame:
    """Typed order-line inserts with their log position and change time."""
    d = _first_insert(routed, "ods_order_detail", DETAIL_FIELDS)
    return d.select(
        "seq", "change_time",
        F.col("d.id").try_cast("bigint").alias("detail_id"),
        F.col("d.order_id").try_cast("bigint").alias("order_id"),
        F.col("d.sku_id").try_cast("bigint").alias("sku_id"),
        F.col("d.sku_name").alias("sku_name"),
        money(F.col("d.order_price")).alias("order_price"),
        F.col("d.sku_num").try_cast("bigint").alias("sku_num"),
        wall_clock_to_ts(F.col("d.create_time")).alias("create_time"),
    )


def first_order_ids(orders: DataFrame) -> DataFrame:
    """The id of each user's earliest order by (create_time, id); an unknown time sorts last.

    An aggregate rather than a window, so a user with a huge number of orders
    is combined map-side instead of sorted in one task.
    """
    return (orders.groupBy("user_id")
            .agg(F.min(F.struct(F.col("create_time").isNull().alias("_unknown"), F.col("create_time"),
                                F.col("order_id"))).alias("m"))
            .select(F.col("m.order_id").alias("order_id"), F.lit(True).alias("is_first_order")))


def flag_first_orders(orders: DataFrame) -> DataFrame:
    firsts = first_order_ids(orders)
    return (orders.join(firsts, "order_id", "left")
            .withColumn("is_first_order", F.coalesce(F.col("is_first_order"), F.lit(False))))


def enrich_orders(orders: DataFrame, current: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with date and hour, province names and codes, buyer band and gender, first-order flag."""
    prov = _dim(current, "base_province", "name string, area_code string, iso_code string").select(
        F.col("id").try_cast("bigint").alias("province_id"), F.col("d.name").alias("province_name"),
        F.col("d.area_code").alias("province_area_code"), F.col("d.iso_code").alias("province_iso_code"))
    u = users.select("user_id", F.col("age_group").alias("user_age_group"), F.col("gender_name").alias("user_gender"))
    o = flag_first_orders(orders)
    out = o.join(prov, "province_id", "left").join(u, "user_id", "left")
    return out.select(
        "order_id", "user_id", "province_id", "order_status", "create_time",
        F.to_date("create_time").alias("create_date"), F.hour("create_time").alias("create_hour"),
        "province_name", "province_area_code", "province_iso_code", "user_age_group", "user_gender",
        "original_total_amount", "benefit_reduce_amount", "feight_fee", "final_total_amount", "is_first_order",
    )


def enrich_order_details(details: DataFrame, skus: DataFrame) -> DataFrame:
    """Order lines with the product family, brand and category of their SKU; misses kept."""
    s = skus.select("sku_id", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name")
    out = details.join(s, "sku_id", "left")
    return out.select("detail_id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
                      "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name")


WIDE_COLUMNS = ["detail_id", "order_id", "user_id", "sku_id", "sku_name", "sku_price", "sku_num", "create_time",
                "dt", "hr", "province_id", "province_name", "province_area_code", "province_iso_code",
                "user_age_group", "user_gender", "original_total_amount", "benefit_reduce_amount", "feight_fee",
                "final_total_amount", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name"]


def order_wide(orders_enriched: DataFrame, details_enriched: DataFrame) -> DataFrame:
    """One wide row per order line: inner join of lines and orders on the order id."""
    o = orders_enriched.select(
        "order_id", "user_id", "create_time", F.col("create_date").alias("dt"), F.col("create_hour").alias("hr"),
        "province_id", "province_name", "province_area_code", "province_iso_code", "user_age_group",
        "user_gender", "original_total_amount", "benefit_reduce_amount", "feight_fee", "final_total_amount")
    d = details_enriched.select("detail_id", "order_id", "sku_id", "sku_name", F.col("order_price").alias("sku_price"),
                                "sku_num", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name")
    return d.join(o, "order_id", "inner").select(*WIDE_COLUMNS)


# ---------------------------------------------------------------- payment allocation

def payable_lines(orders: DataFrame, details: DataFrame, skus: DataFrame) -> DataFrame:
    """Order lines with their order's totals and their SKU's brand: what allocation needs of the wide rows."""
    totals = orders.select("order_id", "original_total_amount", "final_total_amount")
    return (details.select("detail_id", "order_id", "sku_id", F.col("order_price").alias("sku_price"), "sku_num")
            .join(totals, "order_id").join(skus.select("sku_id", "tm_id", "tm_name"), "sku_id", "left"))


def allocate_payment(wide: DataFrame) -> DataFrame:
    """Split each order's paid total over its lines to the cent.

    Lines are taken by detail id. The first line whose running amount reaches
    the order's original total takes the paid total less the shares before it,
    and lines after it get 0; every other line gets the proportional share,
    rounded half away from zero. Adds ``amount`` and ``final_detail_amount``.
    """
    amount_c = to_cents(F.col("sku_price")) * F.col("sku_num").cast("decimal(20,0)")
    by_order = Window.partitionBy("order_id").orderBy("detail_id")
    before = by_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("order_id")
    x = (wide
         .withColumn("_amt", amount_c.cast("decimal(38,0)"))
         .withColumn("_orig", to_cents(F.col("original_total_amount")))
         .withColumn("_final", to_cents(F.col("final_total_amount")))
         .withColumn("_prop", share_cents(F.col("_final"), F.col("_amt"), F.col("_orig")))
         .withColumn("_running", F.sum("_amt").over(by_order.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_given", F.coalesce(F.sum("_prop").over(before), F.lit(0)))
         .withColumn("_hit", F.min(F.when(F.col("_running") == F.col("_orig"), F.col("detail_id"))).over(whole)))
    share = (F.when(F.col("detail_id") == F.col("_hit"), F.col("_final") - F.col("_given"))
             .when(F.col("detail_id") > F.col("_hit"), F.lit(0))
             .otherwise(F.col("_prop")))
    return (x.withColumn("amount", (F.col("sku_price") * F.col("sku_num")).cast(MONEY))
            .withColumn("final_detail_amount", from_cents(share))
            .drop("_amt", "_orig", "_final", "_prop", "_running", "_given", "_hit"))


CUBE_DIMENSIONS = ["province_id", "tm_id", "category3_id", "user_age_group"]


def sales_cube(allocated: DataFrame) -> DataFrame:
    """Daily orders, buyers, quantity and paid amount for every combination of ``CUBE_DIMENSIONS``.

    ``allocated`` holds wide order lines with their ``final_detail_amount``. ``level`` names the dimensions of a row;
    the others are null there, as unknown values are. Lines are summed by order before the buyer's dimensions fan out,
    and by buyer after, so that no distinct count has to keep its members.
    """
    level = [F.col(f"with_{c}") for c in CUBE_DIMENSIONS]
    sums = [F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")]

    def fan_out(df: DataFrame, dims: list[str], keys: list[str], *aggs: Column) -> DataFrame:
        subsets = [[], dims[:1], dims[1:], dims]
        flags = [(F.grouping(c) == 0).alias(f"with_{c}") for c in dims]
        return df.groupingSets([[*keys, *s] for s in subsets], *keys, *dims).agg(*flags, *aggs)

    lines = allocated.select("order_id", "user_id", "dt", *CUBE_DIMENSIONS, F.coalesce("sku_num", F.lit(0)).alias("quantity"),
                             F.coalesce("final_detail_amount", F.lit(0)).cast(MONEY).alias("amount"))
    of_line, of_order = ["tm_id", "category3_id"], ["province_id", "user_age_group"]
    orders = fan_out(lines, of_line, ["dt", "order_id", "user_id", *of_order], *sums)
    line_level = [*of_line, *(f"with_{c}" for c in of_line)]
    buyers = fan_out(orders, of_order, ["dt", "user_id", *line_level], F.count("*").alias("orders"), *sums)
    totals = buyers.groupBy("dt", *CUBE_DIMENSIONS, *level).agg(
        F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"), *sums)
    names = F.concat_ws(",", *(F.when(flag, c) for flag, c in zip(level, CUBE_DIMENSIONS)))
    return totals.select(names.alias("level"), "dt", *CUBE_DIMENSIONS, "orders", "buyers", "quantity", F.col("amount").cast(MONEY).alias("amount"))


def brand_revenue(allocated: DataFrame) -> DataFrame:
    """Allocated payments summed by brand (null brand is its own row)."""
    return (allocated.groupBy("tm_id", "tm_name")
            .agg(F.sum("final_detail_amount").cast(MONEY).alias("amount")))


def category_revenue(details_enriched: DataFrame, skus: DataFrame) -> DataFrame:
    """Line amounts by category name, counting only lines whose SKU is known."""
    known = details_enriched.join(skus.select("sku_id"), "sku_id", "left_semi")
    return (known.groupBy("category3_name")
            .agg(F.sum(F.col("order_price") * F.col("sku_num")).cast(MONEY).alias("amount")))


# ---------------------------------------------------------------- sales summaries

def daily_gmv(orders_enriched: DataFrame) -> DataFrame:
    return (orders_enriched.groupBy(F.col("create_date").alias("dt"))
            .agg(F.count("*").alias("gmv_count"), F.sum("final_total_amount").cast(MONEY).alias("gmv_amount")))


def quarterly_gmv(daily: DataFrame) -> DataFrame:
    label = F.concat(F.year("dt").cast("string"), F.lit("Q"), F.quarter("dt").cast("string"))
    return (daily.groupBy(label.alias("quarter"))
            .agg(F.sum("gmv_count").cast("bigint").alias("gmv_count"),
                 F.sum("gmv_amount").cast(MONEY).alias("gmv_amount")))


def province_gmv(orders_enriched: DataFrame) -> DataFrame:
    return (orders_enriched.groupBy("province_name")
            .agg(F.sum("final_total_amount").cast(MONEY).alias("gmv"), F.count("*").alias("orders")))


def buyer_breakdown(wide: DataFrame, day: str, keyword: str) -> DataFrame:
    """Age-band and gender shares of one day's sales whose product name holds a keyword."""
    m = wide.where((F.col("dt") == F.lit(day).cast("date"))
                   & F.lower(F.col("sku_name")).contains(keyword.lower()))
    cells = m.groupBy("user_age_group", "user_gender").agg(
        F.sum(F.col("sku_price") * F.col("sku_num")).alias("amount"))
    facets = cells.groupBy(
        F.lit("age_group").alias("facet"), F.col("user_age_group").alias("value")).agg(F.sum("amount").alias("amount")
    ).unionByName(cells.groupBy(
        F.lit("gender").alias("facet"), F.col("user_gender").alias("value")).agg(F.sum("amount").alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("facet"))
    return facets.select(
        "facet", "value", F.col("amount").cast(MONEY).alias("amount"),
        F.try_divide(F.col("amount") * 100, total).cast("double").alias("percent"))


# ---------------------------------------------------------------- dimensions as of each line

def _dim_intervals(changes: DataFrame, table: str, fields: str, block_size: int) -> DataFrame:
    """Each change of one dimension with the blocks of the log during which it was current.

    A change that is followed by another one in its own block, or that is a copy, gets an empty range.
    """
    rows = (changes.where(F.col("out_topic") == f"ods_{table}")
            .withColumn("id", _dim_key(F.lit(table), F.col("data")))
            .where(F.col("id").isNotNull())
            .select(F.col("id").try_cast("bigint").alias("key"), "seq", F.from_json("data", fields).alias("d")))
    nxt = F.lead("seq").over(Window.partitionBy("key").orderBy("seq"))
    return rows.select("key", "d", log_block(F.col("seq"), block_size).alias("block"),
                       log_block(nxt, block_size).alias("next_block"))


def log_block(seq: Column, block_size: int) -> Column:
    """The block of the change log that a position lies in, named by its first position."""
    return seq - F.pmod(seq, F.lit(block_size))


def _as_of(facts: DataFrame, key_col: str, intervals: DataFrame, prefix: str) -> DataFrame:
    iv = intervals.select(*[F.col(c).alias(f"{prefix}{c}") for c in intervals.columns])
    cond = ((facts[key_col] == iv[f"{prefix}key"]) & (iv[f"{prefix}block"] <= facts["block"])
            & (iv[f"{prefix}next_block"].isNull() | (facts["block"] < iv[f"{prefix}next_block"])))
    return facts.join(iv, cond, "left")


def lines_as_of_dimensions(lines: DataFrame, changes: DataFrame, block_size: int = 1) -> DataFrame:
    """Each line ``(seq, detail_id, sku_id)`` with SKU, brand and category values as stored when its block ran.

    The log is cut into blocks of ``block_size`` positions, and all dimension changes of a block apply before its
    lines; with blocks of one position a line sees exactly the changes before it. A change is current up to the next
    one of its key, and each line joins the range that holds its block: an equi-join on the key with a range
    condition, so a hot SKU only meets its own few ranges. ``changes`` are routed changes of the three dimensions.
    """
    sku_iv = _dim_intervals(changes, "sku_info", "sku_name string, price string, tm_id string, category3_id string",
                            block_size)
    tm_iv = _dim_intervals(changes, "base_trademark", "tm_name string", block_size)
    c3_iv = _dim_intervals(changes, "base_category3", "name string", block_size)
    x = lines.select("seq", "detail_id", "sku_id", log_block(F.col("seq"), block_size).alias("block"))
    x = _as_of(x, "sku_id", sku_iv, "s_").select(
        *x.columns, F.col("s_d.sku_name").alias("sku_name_then"), money(F.col("s_d.price")).alias("price_then"),
        F.col("s_d.tm_id").try_cast("bigint").alias("tm_id"),
        F.col("s_d.category3_id").try_cast("bigint").alias("category3_id"))
    x = _as_of(x, "tm_id", tm_iv, "t_").select(*[c for c in x.columns], F.col("t_d.tm_name").alias("tm_name_then"))
    x = _as_of(x, "category3_id", c3_iv, "c_").select(*[c for c in x.columns],
                                                       F.col("c_d.name").alias("category3_name_then"))
    return x.select("seq", "detail_id", "sku_id", "sku_name_then", "price_then", "tm_id", "tm_name_then",
                    "category3_id", "category3_name_then")


def order_lines_as_of_dimensions(routed: DataFrame, block_size: int = 1) -> DataFrame:
    """Each order line with SKU, brand and category values as stored when the line arrived."""
    return lines_as_of_dimensions(detail_rows(routed), routed, block_size).drop("seq")


# ---------------------------------------------------------------- baskets

def sku_baskets(details: DataFrame) -> DataFrame:
    """The distinct SKUs of each order."""
    return (details.where(F.col("sku_id").isNotNull()).groupBy("order_id")
            .agg(F.array_sort(F.collect_set("sku_id")).alias("items")))


def frequent_sku_sets(details: DataFrame, min_support: float = 0.001) -> DataFrame:
    """SKU sets contained in at least ``ceil(min_support * baskets)`` baskets (at least one)."""
    from pyspark.ml.fpm import FPGrowth

    baskets = sku_baskets(details)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    fi = model.freqItemsets
    return fi.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                     F.col("freq").cast("bigint").alias("freq"))
