"""Movie catalogue, rating statistics, content similarity, user-made content and search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import recommend as rec
from marketlens.operators import search
from marketlens.operators import tags as tagging
from marketlens.session import work_dir
from marketlens.sources import files
from marketlens.sources.tables import read_table


def _movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def load_movie_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return rec.clean_catalogue(_movies(spark, root))


def movie_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    return rec.rating_counts(_ratings(spark, root))


def monthly_movie_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    return rec.monthly_rating_counts(_ratings(spark, root))


def movie_average_ratings(spark: SparkSession, root: str) -> DataFrame:
    return rec.average_ratings(_ratings(spark, root))


def movie_genre_matches(spark: SparkSession, root: str) -> DataFrame:
    return rec.genre_matches(_movies(spark, root))


def top_movies_per_genre(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return rec.top_per_genre(rec.genre_matches(_movies(spark, root)), rec.average_ratings(_ratings(spark, root)), n)


def movie_tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    m = _movies(spark, root)
    w = rec.tfidf_terms(m, "mid", F.regexp_replace(F.col("genres"), r"\|", " "))
    return w.select(F.col("id").alias("mid"), "term", "weight")


def movie_content_similarity(spark: SparkSession, root: str, threshold: float = 0.6) -> DataFrame:
    m = _movies(spark, root)
    w = rec.tfidf_terms(m, "mid", F.regexp_replace(F.col("genres"), r"\|", " "))
    return rec.cosine_pairs_sparse(w, threshold).select(F.col("id").alias("mid"), "other", "sim")


def ugc_content_similarity(spark: SparkSession, root: str, threshold: float = 0.9, n: int = 30) -> DataFrame:
    items = read_table(spark, root, "ugc_content")
    w = rec.tfidf_terms(items, "id", F.col("content"))
    pairs = rec.cosine_pairs_sparse(w, threshold, n)
    return rec.ranked_lists(pairs, "id", "other", "sim", n).select("id", "rank", "other", "sim")


def ugc_recommendation_details(spark: SparkSession, root: str) -> DataFrame:
    return rec.attach_content(ugc_content_similarity(spark, root), read_table(spark, root, "ugc_content"))


def top_praised_ugc(spark: SparkSession, root: str, min_plays: int = 200, n: int = 200) -> DataFrame:
    return rec.top_praised(read_table(spark, root, "ugc_actions"), min_plays, n)


def top_praised_ugc_monthly(spark: SparkSession, root: str, min_plays: int = 200, n: int = 200) -> DataFrame:
    return rec.top_praised_monthly(read_table(spark, root, "ugc_actions"), min_plays, n)


# ---------------------------------------------------------------- search

def search_movies_all(spark: SparkSession, root: str, phrase: str = "norgor", language: str = "English") -> DataFrame:
    hits = search.search_all(_movies(spark, root), "name", phrase, "language", language)
    return hits.select("mid", "name", "language")


def search_movies_any(spark: SparkSession, root: str, phrase: str = "ixvi zujo", genre: str = "Drama",
                      start: int = 0, size: int = 10) -> DataFrame:
    m = _movies(spark, root).withColumn("minutes", search.leading_number(F.col("timelong")))
    order = [F.col("minutes").desc_nulls_last(), F.col("mid").asc()]
    return search.search_any(m, "descri", phrase, "genres", genre, order, start, size).select(
        "rank", "mid", "name", "minutes")


def search_movies_wildcard(spark: SparkSession, root: str, pattern: str = "K*(19??)") -> DataFrame:
    return search.search_wildcard(_movies(spark, root), "name", pattern).select("mid", "name")


def search_movies_in(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    names = names if names is not None else ["Talzumi Kukutor", "Opvi Satorvi", "Saros Wimop"]
    return search.search_in(_movies(spark, root), "directors", names).select("mid", "name", "directors")


def search_movie_page(spark: SparkSession, root: str, text: str = "kukutor lamix norgor", actor: str = "Ulku Karen",
                      descending: bool = True, start: int = 0, size: int = 20) -> DataFrame:
    m = _movies(spark, root)
    hits = m.where(search.any_token_in(F.col("name"), text) & search.piece_equals(F.col("actors"), actor))
    hits = hits.join(rec.average_ratings(_ratings(spark, root)).withColumnRenamed("avg", "avg_score"), "mid", "left")
    key = F.col("avg_score").desc_nulls_last() if descending else F.col("avg_score").asc_nulls_last()
    return search.page(hits, [key, F.col("mid").asc()], start, size).select("rank", "mid", "name", "avg_score")


def highlight_movie_matches(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    terms = terms or ["norgor", "lamix", "kukutor"]
    m = _movies(spark, root)
    hits = m.where(search.any_token_in(F.col("name"), " ".join(terms)))
    return hits.select("mid", search.highlight(F.col("name"), terms).alias("highlighted"))


def recommend_by_tags(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the tags and the lists made from them into collections of ``store``, a new folder by default.

    ``tags``, ``rejected_tags`` (with a reason) and ``tag_recommendations`` each replace their version before.
    """
    store = store or work_dir(spark, "movie-tags")
    cleaned = tagging.clean_tags(read_table(spark, root, "movie_tags"), _movies(spark, root))
    files.replace_collection(cleaned.where("reject_reason IS NULL").drop("reject_reason"), store, "tags")
    files.replace_collection(cleaned.where("reject_reason IS NOT NULL"), store, "rejected_tags")
    lists = tagging.recommend_by_tags(files.read_collection(spark, store, "tags"), _ratings(spark, root))
    files.replace_collection(lists, store, "tag_recommendations")
    return files.read_collection(spark, store, "tag_recommendations")


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

MOVIE_RATING_COUNTS_SQL = "SELECT mid, count(*) AS count FROM (SELECT DISTINCT * FROM ratings) GROUP BY mid"

MONTHLY_MOVIE_RATING_COUNTS_SQL = """
SELECT mid, CAST(strftime(make_timestamp(ts * 1000000), '%Y%m') AS INTEGER) AS yearmonth, count(*) AS count
FROM (SELECT DISTINCT * FROM ratings) GROUP BY ALL
"""

MOVIE_AVERAGE_RATINGS_SQL = """
SELECT mid, avg(score) AS avg FROM (SELECT DISTINCT * FROM ratings) WHERE score IS NOT NULL GROUP BY mid
"""

_GENRES = ("['Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family', 'Fantasy', "
           "'Foreign', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science', 'Tv', 'Thriller', 'War', "
           "'Western']")

MOVIE_GENRE_MATCHES_SQL = f"""
SELECT g AS genre, mid FROM movies, (SELECT unnest({_GENRES}) AS g)
WHERE contains(lower(genres), lower(g))
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH m AS ({MOVIE_GENRE_MATCHES_SQL}), a AS ({MOVIE_AVERAGE_RATINGS_SQL}),
     r AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg DESC, mid) AS INTEGER) AS rank, mid, avg
           FROM m JOIN a USING (mid))
SELECT * FROM r WHERE rank <= 10
"""

MOVIE_TFIDF_FEATURES_SQL = """
WITH t AS (SELECT mid, unnest(regexp_split_to_array(lower(replace(genres, '|', ' ')), '\\s+')) AS term FROM movies),
     c AS (SELECT mid, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY ALL),
     d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
     n AS (SELECT count(*) AS n FROM movies)
SELECT mid, term, tf * ln((n.n + 1) / (df + 1)) AS weight FROM c JOIN d USING (term), n
"""

MOVIE_CONTENT_SIMILARITY_SQL = f"""
WITH w AS ({MOVIE_TFIDF_FEATURES_SQL}),
     nm AS (SELECT mid, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY mid),
     d AS (SELECT a.mid, b.mid AS other, sum(a.weight * b.weight) AS dot FROM w a JOIN w b USING (term)
           WHERE a.mid <> b.mid GROUP BY ALL)
SELECT d.mid, d.other, least(dot / (x.norm * y.norm), 1.0) AS sim
FROM d JOIN nm x ON x.mid = d.mid JOIN nm y ON y.mid = d.other
WHERE dot / (x.norm * y.norm) > 0.6
"""

TOP_PRAISED_UGC_SQL = """
WITH p AS (SELECT ugc_id, count(*) AS plays, CAST(sum(praise) AS BIGINT) AS praises FROM (SELECT DISTINCT * FROM ugc_actions)
           GROUP BY ugc_id HAVING count(*) > 200)
SELECT CAST(row_number() OVER (ORDER BY praises / plays DESC, ugc_id) AS INTEGER) AS rank, ugc_id, plays, praises,
       praises / plays AS score
FROM p ORDER BY rank LIMIT 200
"""

SEARCH_MOVIES_WILDCARD_SQL = "SELECT mid, name FROM movies WHERE name LIKE 'K%(19__)'"

SEARCH_MOVIES_IN_SQL = """
SELECT mid, name, directors FROM movies
WHERE len(list_intersect(string_split(directors, '|'), ['Talzumi Kukutor', 'Opvi Satorvi', 'Saros Wimop'])) > 0
"""

_TRIM = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_LIST = ("list_filter(list_transform(string_split({c}, '|'), lambda p: regexp_replace(p, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),"
         " lambda p: p <> '')")

LOAD_MOVIE_CATALOGUE_SQL = ("SELECT mid, " + ", ".join(_TRIM.format(c=c) + f" AS {c}" for c in
                                                       ("name", "descri", "timelong", "issue", "shoot"))
                            + ", " + ", ".join(_LIST.format(c=c) + f" AS {c}" for c in
                                               ("language", "genres", "actors", "directors")) + " FROM movies")

_TOKENS = "list_transform(regexp_extract_all({c}, '[\\pL\\p{{Nd}}]+'), lambda t: lower(t))"

SEARCH_MOVIES_ALL_SQL = f"""
SELECT mid, name, language FROM movies
WHERE contains(' ' || array_to_string({_TOKENS.format(c='name')}, ' ') || ' ', ' norgor ')
  AND list_contains(string_split(language, '|'), 'English')
"""

SEARCH_MOVIES_ANY_SQL = f"""
WITH m AS (SELECT mid, name, TRY_CAST(regexp_extract(timelong, '^\\s*([0-9]+)', 1) AS INTEGER) AS minutes FROM movies
           WHERE contains(' ' || array_to_string({_TOKENS.format(c='descri')}, ' ') || ' ', ' ixvi zujo ')
              OR list_contains(string_split(genres, '|'), 'Drama'))
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY minutes DESC NULLS LAST, mid) AS INTEGER) AS rank, mid, name, minutes
               FROM m) WHERE rank <= 10
"""

SEARCH_MOVIE_PAGE_SQL = f"""
WITH m AS (SELECT mid, name FROM movies
           WHERE len(list_intersect({_TOKENS.format(c='name')}, ['kukutor', 'lamix', 'norgor'])) > 0
             AND list_contains(string_split(actors, '|'), 'Ulku Karen')),
     a AS ({MOVIE_AVERAGE_RATINGS_SQL})
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY a.avg DESC NULLS LAST, m.mid) AS INTEGER) AS rank, m.mid, m.name,
                      a.avg AS avg_score
               FROM m LEFT JOIN a USING (mid)) WHERE rank <= 20
"""

HIGHLIGHT_MATCH_IDS_SQL = f"""
SELECT mid FROM movies WHERE len(list_intersect({_TOKENS.format(c='name')}, ['norgor', 'lamix', 'kukutor'])) > 0
"""

UGC_CONTENT_SIMILARITY_SQL = """
WITH t AS (SELECT id, unnest(regexp_split_to_array(lower(content), '\\s+')) AS term FROM ugc_content),
     c AS (SELECT id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY ALL),
     d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
     n AS (SELECT count(*) AS n FROM ugc_content),
     w AS (SELECT id, term, tf * ln((n.n + 1) / (df + 1)) AS weight FROM c JOIN d USING (term), n),
     nm AS (SELECT id, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY id),
     p AS (SELECT a.id, b.id AS other, sum(a.weight * b.weight) AS dot FROM w a JOIN w b USING (term)
           WHERE a.id <> b.id GROUP BY ALL),
     s AS (SELECT p.id, p.other, least(dot / (x.norm * y.norm), 1.0) AS sim FROM p JOIN nm x ON x.id = p.id
           JOIN nm y ON y.id = p.other WHERE x.norm > 0 AND y.norm > 0 AND dot / (x.norm * y.norm) > 0.9)
SELECT * FROM (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY round(sim, 9) DESC, other) AS INTEGER) AS rank,
                      other, sim
               FROM s) WHERE rank <= 30
"""

TOP_PRAISED_UGC_MONTHLY_SQL = """
WITH p AS (SELECT strftime(timezone('UTC', create_time), '%Y-%m') AS month, ugc_id, count(*) AS plays,
                  CAST(sum(praise) AS BIGINT) AS praises
           FROM (SELECT DISTINCT * FROM ugc_actions) GROUP BY 1, 2 HAVING count(*) > 200)
SELECT CAST(row_number() OVER (ORDER BY month DESC, praises / plays DESC, ugc_id) AS INTEGER) AS rank, month, ugc_id,
       plays, praises, praises / plays AS score
FROM p ORDER BY rank LIMIT 200
"""

UGC_RECOMMENDATION_DETAILS_SQL = f"""
WITH s AS ({UGC_CONTENT_SIMILARITY_SQL})
SELECT s.id, CAST(row_number() OVER (PARTITION BY s.id ORDER BY c.play DESC, s.other) AS INTEGER) AS pos, s.other,
       c.author, c.name, c.play, c.praise
FROM s JOIN ugc_content c ON c.id = s.other WHERE c.ugc_type = 3
"""

RECOMMEND_BY_TAGS_SQL = r"""
WITH t AS (SELECT uid, mid, lower(regexp_replace(tag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS tag FROM movie_tags
           WHERE mid IN (SELECT mid FROM movies)),
     c AS (SELECT mid, tag, count(DISTINCT uid) AS n FROM t WHERE tag <> '' GROUP BY mid, tag),
     w AS (SELECT mid, tag, n * ln(((SELECT count(DISTINCT mid) FROM c) + 1) / (count(*) OVER (PARTITION BY tag) + 1)) AS w FROM c),
     v AS (SELECT mid, tag, w / sqrt(sum(w * w) OVER (PARTITION BY mid)) AS w FROM w WHERE w > 0),
     l AS (SELECT uid, mid, score FROM ratings WHERE score IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY uid, mid ORDER BY ts DESC, score DESC) = 1),
     p AS (SELECT uid, tag, sum(w) AS w FROM l JOIN v USING (mid) WHERE score > 3 GROUP BY uid, tag),
     s AS (SELECT p.uid, v.mid, round(sum(p.w * v.w) / any_value(norm), 6) AS score
           FROM p JOIN v USING (tag) JOIN (SELECT uid, sqrt(sum(w * w)) AS norm FROM p GROUP BY uid) USING (uid) GROUP BY p.uid, v.mid)
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS INTEGER) AS rank, mid, score FROM s
WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = s.uid AND r.mid = s.mid) QUALIFY rank <= 20
"""
