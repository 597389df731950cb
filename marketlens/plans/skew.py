"""Skewed search-log queries: load diagnosis, salted aggregation, hot keys and salted joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import profiles, skew
from marketlens.sources.tables import read_table


def _searches(spark: SparkSession, root: str) -> DataFrame:
    """The search log without copies, in tasks whose size does not grow with the log."""
    log = read_table(spark, root, "search_log")
    return log.repartition(skew.tasks_for(log), "id").dropDuplicates(["id"])


def _names(spark: SparkSession, root: str) -> DataFrame:
    return profiles.latest_registrations(read_table(spark, root, "registrations")).select("uid", "name")


def partition_load(spark: SparkSession, root: str, counts: tuple[int, ...] = (12, 17, 5)) -> DataFrame:
    s = _searches(spark, root)
    key = F.regexp_extract(F.col("uid"), r"^u([0-9]+)$", 1).try_cast("bigint")
    return skew.partition_load(s, key, list(counts))


def salted_user_activity(spark: SparkSession, root: str, salts: int = 10) -> DataFrame:
    s = _searches(spark, root).withColumn("_chars", F.coalesce(F.length("key_word"), F.lit(0)))
    return skew.salted_aggregate(s, "uid", "id", {"requests": ("count", F.col("id")), "chars": ("sum", F.col("_chars"))},
                                 salts)


def drop_hot_keys(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    s = _searches(spark, root).select("id", "uid", "key_word", "time")
    return skew.drop_hot_keys(s, "uid", n).select("id", "uid", "key_word", "time")


def hot_key_search_join(spark: SparkSession, root: str, hot_n: int = 10, copies: int = 10) -> DataFrame:
    s = _searches(spark, root).select("id", "uid", "key_word")
    hot = skew.heaviest_keys(s, "uid", hot_n)
    return skew.hot_key_join(s, _names(spark, root), "uid", "id", hot, copies).select("id", "uid", "key_word", "name")


def salted_search_join(spark: SparkSession, root: str, salts: int = 10) -> DataFrame:
    s = _searches(spark, root).select("id", "uid", "key_word")
    tasks = skew.tasks_for(read_table(spark, root, "search_log"))
    return skew.salted_join(s, _names(spark, root), "uid", "id", salts, tasks).select("id", "uid", "key_word", "name")


def search_with_names(spark: SparkSession, root: str) -> DataFrame:
    s = _searches(spark, root).select("id", "uid")
    return skew.lookup_join(s, _names(spark, root), "uid", {"name": ""}).select("id", "uid", "name")


def bucket_by_key_suffix(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    s = _searches(spark, root)
    digit = F.substring(F.col("uid"), -1, 1)
    bucket = F.when(digit.rlike("^[0-9]$"), F.pmod(digit.cast("int"), F.lit(n)))
    return s.select("id", "uid", bucket.cast("int").alias("bucket"))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_SEARCHES = "(SELECT DISTINCT * FROM search_log)"
_NAMES = ("(SELECT uid, name FROM registrations QUALIFY row_number() OVER "
          "(PARTITION BY uid ORDER BY created_at DESC, email DESC) = 1)")

PARTITION_LOAD_SQL = f"""
WITH k AS (SELECT TRY_CAST(regexp_extract(uid, '^u([0-9]+)$', 1) AS BIGINT) AS k FROM {_SEARCHES}),
     g AS (SELECT n, unnest(range(n)) AS bucket FROM (SELECT unnest([12, 17, 5]) AS n)),
     l AS (SELECT n, ((k % n) + n) % n AS bucket, count(*) AS rows, count(DISTINCT k) AS keys
           FROM k, (SELECT unnest([12, 17, 5]) AS n) WHERE k IS NOT NULL GROUP BY ALL)
SELECT CAST(g.n AS INTEGER) AS n, CAST(g.bucket AS INTEGER) AS bucket, coalesce(l.rows, 0) AS rows, coalesce(l.keys, 0) AS keys FROM g LEFT JOIN l USING (n, bucket)
"""

SALTED_USER_ACTIVITY_SQL = f"""
SELECT uid, count(*) AS requests, CAST(sum(coalesce(length(key_word), 0)) AS BIGINT) AS chars FROM {_SEARCHES} GROUP BY uid
"""

DROP_HOT_KEYS_SQL = f"""
SELECT id, uid, key_word, time FROM {_SEARCHES}
WHERE uid NOT IN (SELECT uid FROM {_SEARCHES} GROUP BY uid ORDER BY count(*) DESC, uid LIMIT 1)
"""

HOT_KEY_SEARCH_JOIN_SQL = f"SELECT s.id, s.uid, s.key_word, n.name FROM {_SEARCHES} s JOIN {_NAMES} n USING (uid)"

SEARCH_WITH_NAMES_SQL = f"SELECT s.id, s.uid, coalesce(n.name, '') AS name FROM {_SEARCHES} s LEFT JOIN {_NAMES} n USING (uid)"

BUCKET_BY_KEY_SUFFIX_SQL = f"""
SELECT id, uid, CASE WHEN regexp_full_match(right(uid, 1), '[0-9]') THEN CAST(right(uid, 1) AS INTEGER) % 5 END AS bucket
FROM {_SEARCHES}
"""
