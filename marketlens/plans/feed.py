"""Follower feed queries over the ordered action log (``feed_actions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import feed
from marketlens.sources.tables import read_table


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_actions")


def follow_graph(spark: SparkSession, root: str) -> DataFrame:
    return feed.follow_graph(_actions(spark, root))


def build_inboxes(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    return feed.build_inboxes(_actions(spark, root), keep)


def read_feed(spark: SparkSession, root: str, readers: list[str] | None = None) -> DataFrame:
    a = _actions(spark, root)
    r = None if readers is None else spark.createDataFrame([(x,) for x in readers], "reader string")
    return feed.read_feed(feed.build_inboxes(a), a, r)


def posts_by_author(spark: SparkSession, root: str, authors: list[str] | None = None) -> DataFrame:
    authors = authors or ["u0000000001", "u0000000002", "u0000000021"]
    return feed.posts_by_author(_actions(spark, root), spark.createDataFrame([(x,) for x in authors], "author string"))


def follow_suggestions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return feed.follow_suggestions(_actions(spark, root), n)


# ---------------------------------------------------------------- reference SQL (DuckDB) used by the tests

FOLLOW_GRAPH_SQL = """
SELECT uid AS follower, target AS author FROM feed_actions WHERE action IN ('follow', 'unfollow')
QUALIFY row_number() OVER (PARTITION BY uid, target ORDER BY seq DESC) = 1 AND action = 'follow'
"""

BUILD_INBOXES_SQL = f"""
WITH e AS ({FOLLOW_GRAPH_SQL}),
     p AS (SELECT uid AS author, seq AS post_seq, ts,
                  row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC) AS pos
           FROM feed_actions WHERE action = 'publish')
SELECT e.follower AS reader, e.author, CAST(p.pos AS INTEGER) AS pos, p.post_seq, p.ts FROM e JOIN p USING (author) WHERE p.pos <= 2
"""

READ_FEED_SQL = f"""
SELECT i.reader,
       CAST(row_number() OVER (PARTITION BY i.reader ORDER BY i.author, i.ts DESC, i.post_seq DESC) AS INTEGER) AS pos,
       i.author, i.post_seq, f.content
FROM ({BUILD_INBOXES_SQL}) i JOIN feed_actions f ON f.seq = i.post_seq
"""

POSTS_BY_AUTHOR_SQL = """
SELECT uid AS author, CAST(row_number() OVER (PARTITION BY uid ORDER BY ts, seq) AS INTEGER) AS pos, seq AS post_seq, ts, content
FROM feed_actions WHERE action = 'publish' AND uid IN ('u0000000001', 'u0000000002', 'u0000000021')
"""

FOLLOW_SUGGESTIONS_SQL = f"""
WITH e AS (SELECT * FROM ({FOLLOW_GRAPH_SQL}) WHERE author IS NOT NULL),
     c AS (SELECT x.follower AS uid, y.author, count(*) AS common FROM e x JOIN e y ON y.follower = x.author
           WHERE x.follower <> y.author GROUP BY x.follower, y.author)
SELECT c.uid, CAST(row_number() OVER (PARTITION BY c.uid ORDER BY c.common DESC, f.followers DESC, c.author) AS INTEGER) AS rank,
       c.author, c.common, f.followers
FROM c JOIN (SELECT author, count(*) AS followers FROM e GROUP BY author) f USING (author)
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.follower = c.uid AND e.author = c.author)
QUALIFY rank <= 10
"""
