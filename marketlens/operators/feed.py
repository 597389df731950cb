"""A follower feed from an ordered log of publish, follow and unfollow actions.

Fan-out on publish, back-fill on follow and clearing on unfollow net out to:
each reader's inbox holds the latest ``keep`` posts of every author the
reader currently follows. The jobs compute that net state directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def follow_graph(actions: DataFrame) -> DataFrame:
    """Current edges: for each (follower, author) pair the latest follow/unfollow decides."""
    fu = actions.where(F.col("action").isin("follow", "unfollow"))
    last = fu.groupBy("uid", "target").agg(F.max_by("action", "seq").alias("a"))
    return last.where(F.col("a") == "follow").select(F.col("uid").alias("follower"), F.col("target").alias("author"))


def posts(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("action") == "publish").select(
        F.col("uid").alias("author"), F.col("seq").alias("post_seq"), "ts", "content")


def latest_posts(posts_df: DataFrame, keep: int) -> DataFrame:
    """Each author's ``keep`` newest posts (ties by higher seq); pos 1 is the newest.

    A rank filter over a window lets Spark keep only ``keep`` rows per author
    in each task before the shuffle, so a prolific author is cut early.
    """
    w = Window.partitionBy("author").orderBy(F.col("ts").desc(), F.col("post_seq").desc())
    return posts_df.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= keep)


def build_inboxes(actions: DataFrame, keep: int = 2) -> DataFrame:
    edges = follow_graph(actions)
    top = latest_posts(posts(actions), keep)
    return edges.join(top, "author").select(F.col("follower").alias("reader"), "author",
                                            F.col("pos").cast("int").alias("pos"), "post_seq", "ts")


def read_feed(inboxes: DataFrame, actions: DataFrame, readers: DataFrame | None = None) -> DataFrame:
    """Inbox entries resolved to content, by author ascending then newest first.

    An inbox holds a few posts of each followed author, so one reader's
    entries fit a window.
    """
    ib = inboxes if readers is None else inboxes.join(readers.select("reader").distinct(), "reader", "left_semi")
    content = posts(actions).select("post_seq", "content")
    entries = ib.join(content, "post_seq")
    w = Window.partitionBy("reader").orderBy("author", F.col("ts").desc(), F.col("post_seq").desc())
    return entries.select("reader", F.row_number().over(w).alias("pos"), "author", "post_seq", "content")


def posts_by_author(actions: DataFrame, authors: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """All posts of the listed authors (matched by equality), oldest first.

    Posts are numbered within time buckets, and the counts of an author's
    earlier buckets are added, so a prolific author is spread over many tasks.
    """
    p = posts(actions).join(authors.select("author").distinct(), "author", "left_semi")
    p = p.withColumn("bucket", F.floor(F.col("ts") / bucket_ms))
    earlier = Window.partitionBy("author").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = p.groupBy("author", "bucket").agg(F.count("*").alias("n")).select(
        "author", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("author", "bucket").orderBy("ts", "post_seq")
    numbered = p.withColumn("at", F.row_number().over(within)).join(before, ["author", "bucket"])
    return numbered.select("author", (F.col("before") + F.col("at")).cast("int").alias("pos"), "post_seq", "ts", "content")


def follow_suggestions(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` authors that most of a user's followed authors follow, leaving out the user and those already followed.

    Ties go to the author with more followers, then to the lower name. Work grows with the number of two-step paths;
    paths through one author are counted before they are shuffled, and adaptive execution splits that author's join.
    """
    edges = follow_graph(actions).where(F.col("author").isNotNull())
    followers = edges.groupBy("author").agg(F.count("follower").alias("followers"))
    first = edges.select(F.col("follower").alias("uid"), F.col("author").alias("via"))
    second = edges.select(F.col("follower").alias("via"), "author")
    paths = first.join(second, "via").where(F.col("uid") != F.col("author"))
    common = paths.groupBy("uid", "author").agg(F.count("*").alias("common"))
    new = common.join(edges.withColumnRenamed("follower", "uid"), ["uid", "author"], "left_anti").join(followers, "author")
    w = Window.partitionBy("uid").orderBy(F.col("common").desc(), F.col("followers").desc(), "author")
    ranked = new.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("uid", "rank", "author", "common", "followers")
