"""Registration, keyword and brand-label queries, and the merged user profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import brands, profiles, textstats
from marketlens.session import checkpoint_root
from marketlens.sources.tables import read_table

AS_OF = "2026-04-10"


def _regs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registrations")


def adult_registrations(spark: SparkSession, root: str) -> DataFrame:
    return profiles.adult_registrations(_regs(spark, root))


def birth_decade_cohorts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return profiles.birth_decade_cohorts(_regs(spark, root), as_of)


def registered_age_stats(spark: SparkSession, root: str, lo: int = 20, hi: int = 40) -> DataFrame:
    return profiles.registered_age_stats(_regs(spark, root), lo, hi)


def age_buckets(spark: SparkSession, root: str, lo: int = 20, hi: int = 40) -> DataFrame:
    return profiles.age_buckets(_regs(spark, root), lo, hi)


def daily_registration_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.daily_registration_counts(_regs(spark, root))


def truncated_average_age(spark: SparkSession, root: str) -> DataFrame:
    return profiles.truncated_average(_regs(spark, root), profiles.parsed_age())


def average_age(spark: SparkSession, root: str) -> DataFrame:
    return profiles.average(_regs(spark, root), profiles.parsed_age())


def sum_ages_with_rejects(spark: SparkSession, root: str) -> DataFrame:
    return profiles.sum_with_rejects(_regs(spark, root), "age")


def users_by_id(spark: SparkSession, root: str, ids: list[str] | DataFrame | None = None) -> DataFrame:
    if ids is None:
        ids = ["u0000000001", "u0000000002", "u0000000003", "u0000000002", "u9999999999"]
    if isinstance(ids, list):
        ids = spark.createDataFrame([(i,) for i in ids], "uid string")
    return profiles.users_by_id(_regs(spark, root), ids)


def search_users_age_range(spark: SparkSession, root: str, lo: int = 20, hi: int = 40) -> DataFrame:
    return profiles.users_in_age_range(_regs(spark, root), lo, hi)


def _searches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_log").dropDuplicates(["id"])


def keyword_word_count(spark: SparkSession, root: str) -> DataFrame:
    return textstats.word_count(_searches(spark, root), "key_word")


def user_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return textstats.user_term_frequencies(_searches(spark, root))


def user_keywords(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Keyword labels; the term table feeds three steps, so it is tokenised once and written to the checkpoint folder."""
    checkpoint_root(spark)
    return textstats.user_keywords(user_term_frequencies(spark, root).checkpoint(eager=True), n)


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Postings per word; the per-file term counts are written once as an intermediate table."""
    checkpoint_root(spark)
    docs = read_table(spark, root, "documents")
    return textstats.inverted_index(textstats.term_file_counts(docs, "text", "source").checkpoint(eager=True))


def brand_preferences(spark: SparkSession, root: str) -> DataFrame:
    return brands.brand_preferences(read_table(spark, root, "brand_views"))


def brand_switch_deltas(spark: SparkSession, root: str, mode: str = "net") -> DataFrame:
    return brands.brand_switch_deltas(read_table(spark, root, "brand_views"), mode)


def merge_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.merge_profiles(_regs(spark, root), user_keywords(spark, root), brand_preferences(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

_AGE = "CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(age, ' ') AS INTEGER) END"
_LATEST = ("(SELECT * FROM registrations QUALIFY row_number() OVER "
           "(PARTITION BY uid ORDER BY created_at DESC, email DESC) = 1)")

ADULT_REGISTRATIONS_SQL = f"""
SELECT uid, CAST(timezone('UTC', created_at) AS TIMESTAMP) AS created_at, name, age
FROM (SELECT uid, created_at, name, {_AGE} AS age FROM registrations) WHERE age > 21
"""

BIRTH_DECADE_COHORTS_SQL = f"""
SELECT uid, birth_year,
       CASE WHEN birth_year IS NULL OR birth_year < 1940 THEN 'unknown'
            WHEN birth_year >= 2010 THEN '2010s+'
            ELSE CAST(birth_year // 10 * 10 AS VARCHAR) || 's' END AS cohort
FROM (SELECT uid, 2026 - {_AGE} AS birth_year FROM {_LATEST})
"""

REGISTERED_AGE_STATS_SQL = f"""
SELECT count(age) AS users, min(age) AS min_age, max(age) AS max_age, avg(age) AS avg_age, CAST(sum(age) AS BIGINT) AS sum_age
FROM (SELECT {_AGE} AS age FROM {_LATEST}) WHERE age BETWEEN 20 AND 40
"""

AGE_BUCKETS_SQL = f"""
SELECT age, count(*) AS users, CAST(row_number() OVER (ORDER BY count(*) DESC, age) AS INTEGER) AS rank
FROM (SELECT {_AGE} AS age FROM {_LATEST}) WHERE age BETWEEN 20 AND 40 GROUP BY age
"""

DAILY_REGISTRATION_COUNTS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS init_date, count(*) AS n FROM registrations GROUP BY 1
"""

TRUNCATED_AVERAGE_AGE_SQL = f"""
SELECT CASE WHEN count(age) > 0 THEN CAST(trunc(sum(age) / count(age)) AS DOUBLE) END AS avg_age
FROM (SELECT {_AGE} AS age FROM registrations)
"""

AVERAGE_AGE_SQL = f"SELECT avg(age) AS avg_age FROM (SELECT {_AGE} AS age FROM registrations)"

SUM_AGES_WITH_REJECTS_SQL = """
SELECT CAST(coalesce(sum(TRY_CAST(age AS HUGEINT)) FILTER (WHERE regexp_full_match(age, '-?[0-9]+')), 0) AS BIGINT) AS total,
       coalesce(list_sort(list(DISTINCT age) FILTER (WHERE NOT regexp_full_match(age, '-?[0-9]+'))), []) AS rejects
FROM registrations WHERE age IS NOT NULL
"""

USERS_BY_ID_SQL = f"""
SELECT uid, name, age, email, CAST(timezone('UTC', created_at) AS TIMESTAMP) AS created_at FROM {_LATEST}
WHERE uid IN ('u0000000001', 'u0000000002', 'u0000000003', 'u9999999999')
"""

SEARCH_USERS_AGE_RANGE_SQL = f"""
SELECT uid, name, age FROM (SELECT uid, name, {_AGE} AS age FROM {_LATEST}) WHERE age BETWEEN 20 AND 40
"""

_SEARCHES = "(SELECT DISTINCT * FROM search_log)"

KEYWORD_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(key_word, '\\s+')) AS word FROM {_SEARCHES} WHERE key_word IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

USER_TERM_FREQUENCIES_SQL = f"""
WITH t AS (SELECT uid, lower(unnest(regexp_extract_all(key_word, '[\\pL\\p{{Nd}}]+'))) AS term
           FROM {_SEARCHES} WHERE key_word IS NOT NULL),
     c AS (SELECT uid, term, count(*) AS n FROM t GROUP BY uid, term)
SELECT uid, term, n, n / sum(n) OVER (PARTITION BY uid) AS tf FROM c
"""

USER_KEYWORDS_SQL = f"""
WITH tf AS ({USER_TERM_FREQUENCIES_SQL}),
     u AS (SELECT count(DISTINCT uid) AS users FROM tf),
     d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
     s AS (SELECT tf.uid, tf.term, tf.tf * ln(u.users / (d.df + 1)) AS score FROM tf JOIN d USING (term), u),
     r AS (SELECT uid, term, row_number() OVER (PARTITION BY uid ORDER BY score DESC, term) AS rk FROM s)
SELECT uid, string_agg(term, ',' ORDER BY rk) AS keywords FROM r WHERE rk <= 3 GROUP BY uid
"""

INVERTED_INDEX_SQL = """
WITH w AS (SELECT source AS file, unnest(regexp_split_to_array(text, '\\s+')) AS word FROM documents
           WHERE text IS NOT NULL),
     c AS (SELECT word, file, count(*) AS n FROM w WHERE word <> '' GROUP BY word, file)
SELECT word, list({'file': file, 'n': n} ORDER BY file) AS postings FROM c GROUP BY word
"""

BRAND_SWITCH_DELTAS_SQL = """
WITH v AS (SELECT DISTINCT * FROM brand_views WHERE brand IS NOT NULL),
     c AS (SELECT *, count(*) OVER (PARTITION BY uid, brand ORDER BY event_time, product_id, brand, use_type
                                    ROWS UNBOUNDED PRECEDING) AS cnt,
                  row_number() OVER (PARTITION BY uid ORDER BY event_time, product_id, brand, use_type) AS view_no
           FROM v),
     f AS (SELECT *, max({'n': cnt, 'b': brand}) OVER (PARTITION BY uid ORDER BY view_no
                                                        ROWS UNBOUNDED PRECEDING) AS fav FROM c),
     p AS (SELECT *, lag(fav) OVER (PARTITION BY uid ORDER BY view_no) AS prev FROM f)
SELECT uid, view_no, make_timestamp(event_time * 1000) AS ts, fav.b AS brand, 1 AS delta FROM p
WHERE prev IS NULL OR prev.b <> fav.b
UNION ALL
SELECT uid, view_no, make_timestamp(event_time * 1000) AS ts, prev.b AS brand, -1 AS delta FROM p
WHERE prev IS NOT NULL AND prev.b <> fav.b
"""

BRAND_PREFERENCES_SQL = """
WITH c AS (SELECT uid, brand, count(*) AS n FROM (SELECT DISTINCT * FROM brand_views) WHERE brand IS NOT NULL GROUP BY ALL)
SELECT uid, list_sort(list([brand, CAST(n AS VARCHAR)])) AS counts, arg_max(brand, (n, brand)) AS favourite,
       sum(n) AS views
FROM c GROUP BY uid
"""

MERGE_USER_PROFILES_SQL = f"""
WITH r AS (SELECT uid, arg_max(name, created_at) FILTER (WHERE name IS NOT NULL) AS name,
                    arg_max(age, created_at) FILTER (WHERE age IS NOT NULL) AS age,
                    arg_max(phone, created_at) FILTER (WHERE phone IS NOT NULL) AS phone,
                    arg_max(email, created_at) FILTER (WHERE email IS NOT NULL) AS email,
                    arg_max(address, created_at) FILTER (WHERE address IS NOT NULL) AS address
             FROM registrations GROUP BY uid),
     reg AS (SELECT uid, name, {_AGE} AS age, phone, email, address FROM r),
     kw AS ({USER_KEYWORDS_SQL}),
     br AS (SELECT uid, favourite AS favourite_brand FROM ({BRAND_PREFERENCES_SQL})),
     ids AS (SELECT uid FROM reg UNION SELECT uid FROM kw UNION SELECT uid FROM br)
SELECT ids.uid, reg.name, reg.age, reg.phone, reg.email, reg.address, kw.keywords, br.favourite_brand
FROM ids LEFT JOIN reg USING (uid) LEFT JOIN kw USING (uid) LEFT JOIN br USING (uid) WHERE ids.uid IS NOT NULL
"""
