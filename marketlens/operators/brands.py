"""Brand preferences from product views, and how each view moves a user's favourite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counted_views(views: DataFrame) -> DataFrame:
    """Views that count: redelivered copies once, rows without a brand ignored."""
    return views.dropDuplicates().where(F.col("brand").isNotNull())


def brand_preferences(views: DataFrame) -> DataFrame:
    """Per user: views of each brand, the favourite (most views, ties to the greatest name) and the total."""
    per = counted_views(views).groupBy("uid", "brand").agg(F.count("*").alias("n"))
    return per.groupBy("uid").agg(
        F.map_from_entries(F.collect_list(F.struct("brand", "n"))).alias("counts"),
        F.max(F.struct("n", "brand"))["brand"].alias("favourite"),
        F.sum("n").cast("bigint").alias("views"))


def brand_switch_deltas(views: DataFrame, mode: str = "net", bucket_ms: int = 3_600_000) -> DataFrame:
    """How each view changes the user's favourite brand.

    Counts only grow, so the favourite after a view is the running maximum of
    (count of the viewed brand so far, brand) over the user's views. ``net``
    emits +1 for the first favourite and -1/+1 on a change. ``literal``
    emits -1 for the old favourite on a change (an empty name before the first
    view) and +1 for the favourite on every other view.

    A user's views are cut into event-time buckets of ``bucket_ms`` so that a
    very active user is spread over many tasks. Per (user, bucket, brand)
    counts are aggregated first; their running sums over earlier buckets give
    each bucket its starting brand counts, favourite and view number. The
    per-view windows then run inside one (user, bucket) at a time.
    """
    order = ["event_time", "product_id", "brand", "use_type"]
    v = counted_views(views).withColumn("bucket", F.floor(F.col("event_time") / bucket_ms).cast("bigint"))
    per = v.groupBy("uid", "bucket", "brand").agg(F.count("*").alias("n"))
    earlier_same_brand = Window.partitionBy("uid", "brand").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per = (per.withColumn("before", F.coalesce(F.sum("n").over(earlier_same_brand), F.lit(0)))
           .withColumn("through", F.col("before") + F.col("n")))
    buckets = per.groupBy("uid", "bucket").agg(
        F.map_from_entries(F.collect_list(F.struct("brand", "before"))).alias("base"),
        F.sum("n").alias("views_in"),
        F.max(F.struct(F.col("through").alias("_cnt"), F.col("brand"))).alias("fav_end"))
    earlier = Window.partitionBy("uid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets.withColumn("fav_start", F.max("fav_end").over(earlier))
               .withColumn("views_before", F.coalesce(F.sum("views_in").over(earlier), F.lit(0)))
               .select("uid", "bucket", "base", "fav_start", "views_before"))
    per_brand = Window.partitionBy("uid", "bucket", "brand").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    per_user = Window.partitionBy("uid", "bucket").orderBy(*order)
    x = (v.join(buckets, ["uid", "bucket"])
         .withColumn("_cnt", F.coalesce(F.col("base")[F.col("brand")], F.lit(0)) + F.count("*").over(per_brand))
         .withColumn("view_no", (F.col("views_before") + F.row_number().over(per_user)).cast("bigint"))
         .withColumn("_run", F.max(F.struct("_cnt", "brand")).over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_fav", F.greatest(F.col("fav_start"), F.col("_run")))
         .withColumn("_prev", F.coalesce(F.lag("_fav").over(per_user), F.col("fav_start"))))
    after, before = F.col("_fav")["brand"], F.col("_prev")["brand"]
    changed = before.isNotNull() & (before != after)
    if mode == "net":
        em = F.when(before.isNull(), F.array(F.struct(after.alias("brand"), F.lit(1).alias("delta")))).when(
            changed, F.array(F.struct(before.alias("brand"), F.lit(-1).alias("delta")),
                             F.struct(after.alias("brand"), F.lit(1).alias("delta"))))
    elif mode == "literal":
        em = F.when(before.isNull() | changed,
                    F.array(F.struct(F.coalesce(before, F.lit("")).alias("brand"), F.lit(-1).alias("delta")))
                    ).otherwise(F.array(F.struct(after.alias("brand"), F.lit(1).alias("delta"))))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    out = x.select("uid", "view_no", F.timestamp_millis("event_time").alias("ts"), F.explode(em).alias("e"))
    return out.select("uid", "view_no", "ts", F.col("e.brand").alias("brand"),
                      F.col("e.delta").cast("int").alias("delta"))
