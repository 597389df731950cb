"""Jobs for skewed keys: diagnosis, two-stage aggregation, hot-key removal and salted joins.

Salts are derived from a hash of each row's id, never from a random number,
so a retried task puts every row in the same place and results do not change
when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_load(df: DataFrame, key: Column, counts: list[int] = (12, 17, 5)) -> DataFrame:
    """Rows and distinct keys that a ``key mod n`` placement puts in each bucket, for several n.

    Every bucket appears, empty ones with 0. Distinct keys are counted by a
    grouped pre-aggregation on (n, bucket, key), not a per-bucket set.
    """
    ns = F.array(*[F.lit(int(n)) for n in counts])
    x = (df.select(key.alias("k"), F.explode(ns).alias("n"))
         .withColumn("bucket", F.pmod(F.col("k"), F.col("n")).cast("int")))
    per_key = x.groupBy("n", "bucket", "k").agg(F.count("*").alias("rows"))
    load = per_key.groupBy("n", "bucket").agg(F.sum("rows").alias("rows"), F.count("k").alias("keys"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(int(n), b) for n in counts for b in range(int(n))], "n int, bucket int")
    return (grid.join(load, ["n", "bucket"], "left").fillna(0, ["rows", "keys"])
            .select("n", "bucket", F.col("rows").cast("bigint").alias("rows"),
                    F.col("keys").cast("bigint").alias("keys")))


def tasks_for(df: DataFrame, rows_per_task: int = 1 << 19) -> int:
    """How many shuffle tasks hold about ``rows_per_task`` rows of ``df`` each; at least as many as the session sets."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows_per_task))


def salt_of(id_col: Column, salts: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(salts)).cast("int")


def salted_aggregate(df: DataFrame, key: str, id_col: str, aggs: dict[str, tuple[str, Column]],
                     salts: int = 10) -> DataFrame:
    """Aggregate by (key, salt), then by key.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``count`` or
    ``sum``; both are re-summed in the second stage, so the result equals the
    plain grouped aggregate.
    """
    first = df.groupBy(key, salt_of(F.col(id_col), salts).alias("_salt")).agg(
        *[(F.count(c) if kind == "count" else F.sum(c)).alias(name) for name, (kind, c) in aggs.items()])
    return first.groupBy(key).agg(*[F.sum(name).cast("bigint").alias(name) for name in aggs])


def heaviest_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` keys with most rows, ties by key ascending (a bounded top-k)."""
    counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), F.col(key).asc()).limit(n).select(key)


def drop_hot_keys(df: DataFrame, key: str, n: int = 1) -> DataFrame:
    """Every row except those of the ``n`` heaviest keys; the hot list is bounded by n and broadcast."""
    return df.join(F.broadcast(heaviest_keys(df, key, n)), key, "left_anti")


def hot_key_join(left: DataFrame, right: DataFrame, on: str, id_col: str, hot: DataFrame,
                 copies: int = 10) -> DataFrame:
    """Inner join where the hot keys are spread over ``copies`` salts and the rest join plainly.

    ``hot`` holds the hot keys (a bounded list, broadcast). The right side must
    have one row per key; its hot rows are copied once per salt. Equal to the
    plain inner join.
    """
    hot_b = F.broadcast(hot.select(on).distinct())
    l_hot = left.join(hot_b, on, "left_semi").withColumn("_salt", salt_of(F.col(id_col), copies))
    l_cold = left.join(hot_b, on, "left_anti")
    r_hot = (right.join(hot_b, on, "left_semi")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))
    r_cold = right.join(hot_b, on, "left_anti")
    return l_hot.join(r_hot, [on, "_salt"]).drop("_salt").unionByName(l_cold.join(r_cold, on))


def salted_join(left: DataFrame, right: DataFrame, on: str, id_col: str, salts: int = 10,
                tasks: int | None = None) -> DataFrame:
    """Inner join with every left row given a salt and the right side copied once per salt.

    The copies are shuffled, never broadcast: they can be far larger than Spark expects of the right side, and a broadcast
    puts all of them into every task. With ``tasks`` the rows are joined in that many tasks.
    """
    l2 = left.withColumn("_salt", salt_of(F.col(id_col), salts))
    if tasks is not None:
        l2 = l2.repartition(tasks, on, "_salt")
    r2 = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).hint("merge")
    return l2.join(r2, [on, "_salt"]).drop("_salt")


def lookup_join(big: DataFrame, small: DataFrame, on: str, default: dict[str, object] | None = None) -> DataFrame:
    """Left join to a lookup with one row per key; misses take ``default`` values.

    Spark broadcasts the lookup if its size in bytes allows, and otherwise
    shuffles both sides and splits skewed keys.
    """
    out = big.join(small, on, "left")
    for c, v in (default or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def top_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` with a rank; a per-task top-n and one small merge."""
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
