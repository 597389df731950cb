"""Movie and user-content recommendation: statistics, term weights, similarity, candidates.

All-pairs cosine similarity is the costly step. Sparse vectors are compared
through a join on shared terms, after two exact reductions: terms whose
weight is zero (present in every item) are dropped, and items with identical
vectors are collapsed to one representative, compared once and expanded
afterwards. Dense vectors are compared block by block with numpy inside
``applyInPandas``; each block pair is one task and emits only pairs above the
threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import words

# The twenty genres the top lists are kept for, matched as case-insensitive substrings.
FIXED_GENRES = ["Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Family",
                "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery", "Romance", "Science", "Tv",
                "Thriller", "War", "Western"]


# ---------------------------------------------------------------- catalogue and statistics

def _list_col(col: Column) -> Column:
    trimmed = F.transform(F.split(col, r"\|", -1), lambda p: F.regexp_replace(p, r"^[\x00-\x20]+|[\x00-\x20]+$", ""))
    return F.filter(trimmed, lambda p: p != "")


def clean_catalogue(movies: DataFrame) -> DataFrame:
    """Trimmed text fields and ``|`` lists split into trimmed, non-empty pieces."""
    def tr(c):
        return F.regexp_replace(F.col(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "").alias(c)
    return movies.select("mid", tr("name"), tr("descri"), tr("timelong"), tr("issue"), tr("shoot"),
                         *[_list_col(F.col(c)).alias(c) for c in ("language", "genres", "actors", "directors")])


def catalogue_rejects(movies: DataFrame) -> DataFrame:
    """Catalogue rows that break the declared schema, with a reason."""
    reason = (F.when(F.col("mid").isNull(), "mid is null")
              .when(F.col("name").isNull(), "name is null"))
    return movies.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def rating_counts(ratings: DataFrame) -> DataFrame:
    return ratings.dropDuplicates().groupBy("mid").agg(F.count("*").alias("count"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    ym = F.date_format(F.timestamp_seconds("ts"), "yyyyMM").cast("int")
    return ratings.dropDuplicates().groupBy("mid", ym.alias("yearmonth")).agg(F.count("*").alias("count"))


def average_ratings(ratings: DataFrame) -> DataFrame:
    return (ratings.dropDuplicates().where(F.col("score").isNotNull())
            .groupBy("mid").agg(F.avg("score").alias("avg")))


def genre_matches(movies: DataFrame, genres: list[str] | None = None) -> DataFrame:
    """Each fixed genre paired with movies whose genre text contains it, ignoring case.

    The genre list is a literal array exploded beside each movie: no join.
    """
    genres = genres or FIXED_GENRES
    g = F.explode(F.array(*[F.lit(x) for x in genres])).alias("genre")
    return (movies.select("mid", "genres", g)
            .where(F.lower(F.col("genres")).contains(F.lower(F.col("genre"))))
            .select("genre", "mid"))


def top_per_genre(matches: DataFrame, averages: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("genre").orderBy(F.col("avg").desc(), F.col("mid").asc())
    ranked = matches.join(averages, "mid").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("genre", "rank", "mid", "avg")


# ---------------------------------------------------------------- term weights

def tfidf_terms(items: DataFrame, id_col: str, text: Column) -> DataFrame:
    """Exact term weights: count in the item times ln((N + 1) / (df + 1))."""
    terms = items.select(F.col(id_col).alias("id"), F.explode(words(F.lower(text))).alias("term"))
    counts = terms.groupBy("id", "term").agg(F.count("*").alias("tf"))
    n_items = items.agg(F.count("*").alias("n")).scalar()
    dfreq = counts.groupBy("term").agg(F.count("*").alias("df"))
    return counts.join(dfreq, "term").select(
        "id", "term", (F.col("tf") * F.log((n_items + 1) / (F.col("df") + 1))).alias("weight"))


def _sparse_cosines(threshold: float, least: float):
    """Compares the vectors of one term, or of two blocks of them, and returns the pairs whose rarest shared term it is."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("tail", ascending=False, ignore_index=True)
        term, low, high = rows["term"].iloc[0], rows["low"].iloc[0], rows["high"].iloc[0]
        block, keys, tail = rows["block"].to_numpy(), rows[["a", "b"]].to_numpy(), rows["tail"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            codes, names = pd.factorize(np.concatenate(rows["terms"].to_numpy()))
            shared = int(np.flatnonzero(names == term)[0])
            ends = np.cumsum(rows["terms"].str.len().to_numpy())
            vectors = np.split(codes, ends[:-1])
            weights = rows["us"].to_numpy()
            there, values = (np.concatenate([v[i] for i in right]) for v in (vectors, weights))
            starts = np.concatenate([[0], np.cumsum([len(vectors[i]) for i in right])])
            weight, place = np.zeros(len(names)), np.zeros(len(names), np.int32)
            for n, i in enumerate(left):
                first = n if low == high else 0
                last = int(np.searchsorted(-tail[right], -least / tail[i]))
                if last <= first:
                    continue
                weight[vectors[i]], place[vectors[i]] = weights[i], np.arange(1, len(vectors[i]) + 1)
                part, at = slice(starts[first], starts[last]), starts[first:last] - starts[first]
                sims = np.add.reduceat(weight[there[part]] * values[part], at)
                hits = np.flatnonzero(sims > threshold)
                if len(hits):
                    rarest = np.maximum.reduceat(place[there[part]], at)[hits]
                    hits = hits[rarest == place[shared]]
                    found.append((np.full(len(hits), i), right[first + hits], sims[hits]))
                weight[vectors[i]], place[vectors[i]] = 0, 0
        i, j, sims = (np.concatenate(c) for c in zip(*found))
        return pd.DataFrame({"a1": keys[i, 0], "b1": keys[i, 1], "a2": keys[j, 0], "b2": keys[j, 1], "sim": sims})
    return run


def cosine_pairs_sparse(weights: DataFrame, threshold: float, best: int | None = None, block_rows: int = 8192) -> DataFrame:
    """Ordered pairs of different ids whose sparse cosine is strictly above ``threshold``.

    With ``best``, only pairs that can be among an item's ``best`` most similar others, ties by smaller id, are sure to
    be returned. Identical items are all equally similar to any other, so the ``best + 1`` smallest ids of them are
    enough, and a large group of copies is never paired with itself. Identical items also share one list of others.

    Exact, with three reductions that never lose a qualifying pair:

    * zero weights are dropped, since they add nothing to a dot product;
    * items with identical vectors share one signature, compared once and
      expanded back to ids at the end (pairs inside a signature have cosine 1);
    * prefix filtering: each unit vector's terms are ordered from the most
      common. All terms that two vectors share lie in the tails that end with
      the rarest of them, so their product is at most the product of these
      tails' norms. Vectors are joined only on terms where that is above the
      threshold. So common words stop generating quadratic candidate lists.

    The vectors of a term are sent to one task, or in blocks of about
    ``block_rows`` to several, and only pairs above the threshold leave it.
    """
    w = weights.where(F.col("weight") > 0)
    sig = w.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("vec"))
    sig = sig.withColumn("sig", F.struct(F.xxhash64(F.to_json("vec")), F.xxhash64(F.lit(1), F.to_json("vec"))))
    vecs = sig.groupBy("sig").agg(F.first("vec").alias("vec"))
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda acc, e: acc + e["weight"] * e["weight"]))
    unit = (vecs.select("sig", F.explode("vec").alias("e"), norm.alias("norm"))
            .select("sig", F.col("e.term").alias("term"), (F.col("e.weight") / F.col("norm")).alias("u")))
    dfreq = unit.groupBy("term").agg(F.count("*").alias("df"))
    common_first = Window.partitionBy("sig").orderBy(F.col("df").desc(), F.col("term").asc()).rowsBetween(
        Window.unboundedPreceding, 0)
    ordered = unit.join(dfreq, "term").withColumn("tail", F.sum(F.col("u") * F.col("u")).over(common_first))
    least = threshold * threshold * (1 - 1e-9)
    sizes = ordered.where(F.col("tail") > least).groupBy("term").agg(F.ceil(F.count("*") / F.lit(block_rows)).cast("int").alias("blocks"))
    entries = ordered.groupBy("sig").agg(F.sort_array(F.collect_list(F.struct((-F.col("df")).alias("o"), "term", "u", "tail"))).alias("e"))
    heads = entries.select("sig", F.col("e.term").alias("terms"), F.col("e.u").alias("us"),
                           F.explode(F.filter("e", lambda e: e["tail"] > least)).alias("h"))
    heads = heads.select("sig.*", "terms", "us", "h.term", "h.tail").toDF("a", "b", "terms", "us", "term", "tail").join(sizes, "term")
    block = F.pmod(F.col("a"), F.col("blocks")).cast("int")
    # a block meets itself and every other block of its term once
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda x: F.struct(F.least(x, "block").alias("low"), F.greatest(x, "block").alias("high")))
    dealt = heads.withColumn("block", block).withColumn("m", F.explode(meets)).select(
        "term", "m.low", "m.high", "block", "a", "b", "tail", "terms", "us")
    found = dealt.groupBy("term", "low", "high").applyInPandas(
        _sparse_cosines(threshold, least), "a1 long, b1 long, a2 long, b2 long, sim double")
    half = found.select(F.struct(F.col("a1").alias("col1"), F.col("b1").alias("col2")).alias("s1"),
                        F.struct(F.col("a2").alias("col1"), F.col("b2").alias("col2")).alias("s2"), "sim")
    both = F.when(F.col("s1") == F.col("s2"), F.array(F.struct("s1", "s2"))).otherwise(
        F.array(F.struct("s1", "s2"), F.struct(F.col("s2").alias("s1"), F.col("s1").alias("s2"))))
    sims = half.select("sim", F.explode(both).alias("p")).select("p.s1", "p.s2", "sim")
    members = sig.select("id", "sig")
    m1 = members.select(F.col("id").alias("id"), F.col("sig").alias("s1"))
    m2 = members.select(F.col("id").alias("other"), F.col("sig").alias("s2"))
    if best is None:
        others = sims.join(m2, "s2")
    else:
        place = F.row_number().over(Window.partitionBy("s2").orderBy("other"))
        others = sims.join(m2.withColumn("_place", place).where(F.col("_place") <= best + 1), "s2")
        place = F.row_number().over(Window.partitionBy("s1").orderBy(F.round("sim", 9).desc(), "other"))
        others = others.withColumn("_place", place).where(F.col("_place") <= best + 1)
    out = others.join(m1, "s1").where(F.col("id") != F.col("other"))
    return out.select("id", "other", F.least(F.col("sim"), F.lit(1.0)).alias("sim"))


def _unit_rows(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of length 1, without vectors that have no direction."""
    vectors = np.vstack(rows["v"].to_numpy())
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    return rows["id"].to_numpy()[norms > 0], vectors[norms > 0] / norms[norms > 0, None]


def _block_cosines(threshold: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == 0]
        right = pdf[pdf["side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame({"id": pd.Series([], dtype="int64"), "other": pd.Series([], dtype="int64"),
                                 "sim": pd.Series([], dtype="float64")})
        (ids_a, a), (ids_b, b) = _unit_rows(left), _unit_rows(right)
        s = a @ b.T
        i, j = np.nonzero(s > threshold)
        ids_a, ids_b = ids_a[i], ids_b[j]
        keep = ids_a != ids_b
        return pd.DataFrame({"id": ids_a[keep], "other": ids_b[keep], "sim": np.minimum(s[i, j][keep], 1.0)})
    return run


def cosine_pairs_dense(vectors: DataFrame, id_col: str, vec_col: str, threshold: float,
                       block_rows: int = 2048) -> DataFrame:
    """Ordered pairs of different ids whose dense cosine is strictly above ``threshold``.

    Vectors are dealt into blocks of about ``block_rows``; every ordered pair
    of blocks is one group, normalised and multiplied in numpy. A zero vector
    matches nothing.
    """
    unit = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<double>").alias("v")).where("v IS NOT NULL")
    n = unit.agg(F.count("*").alias("n")).scalar()
    blocks = F.greatest(F.lit(1), F.ceil(n / F.lit(block_rows))).cast("int")
    unit = unit.withColumn("blk", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("nb", blocks)
    left = unit.select("id", "v", F.col("blk").alias("bi"),
                       F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bj"), F.lit(0).alias("side"))
    right = unit.select("id", "v", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bi"),
                        F.col("blk").alias("bj"), F.lit(1).alias("side"))
    both = left.unionByName(right)
    return both.groupBy("bi", "bj").applyInPandas(_block_cosines(threshold), "id long, other long, sim double")


def ranked_lists(pairs: DataFrame, key: str, item: str, score: str, n: int | None = None) -> DataFrame:
    """For each key, its items ranked by score descending, ties by item ascending.

    Scores are compared rounded to 9 decimals, so equal scores reached by sums
    in a different order still tie.
    """
    w = Window.partitionBy(key).orderBy(F.round(F.col(score), 9).desc(), F.col(item).asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def pairs_as_lists(pairs: DataFrame, key: str = "mid", item: str = "other", score: str = "sim") -> DataFrame:
    """Pairs folded into one list per key, most similar first (the stored collection form)."""
    r = ranked_lists(pairs, key, item, score)
    return r.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", item, score))),
                    lambda s: F.struct(s[item].alias(item), s[score].alias(score))).alias("recs"))


# ---------------------------------------------------------------- user-made content

def top_praised(actions: DataFrame, min_plays: int = 200, n: int = 200) -> DataFrame:
    a = actions.dropDuplicates()
    per = a.groupBy("ugc_id").agg(F.count("*").alias("plays"), F.sum("praise").cast("bigint").alias("praises"))
    per = per.where(F.col("plays") > min_plays).withColumn("score", F.col("praises") / F.col("plays"))
    top = per.orderBy(F.col("score").desc(), F.col("ugc_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("ugc_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "ugc_id", "plays", "praises", "score")


def top_praised_monthly(actions: DataFrame, min_plays: int = 200, n: int = 200) -> DataFrame:
    a = actions.dropDuplicates().withColumn("month", F.date_format("create_time", "yyyy-MM"))
    per = a.groupBy("month", "ugc_id").agg(F.count("*").alias("plays"), F.sum("praise").cast("bigint").alias("praises"))
    per = per.where(F.col("plays") > min_plays).withColumn("score", F.col("praises") / F.col("plays"))
    order = [F.col("month").desc(), F.col("score").desc(), F.col("ugc_id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "month", "ugc_id", "plays", "praises", "score")


def attach_content(pairs: DataFrame, content: DataFrame, servable_type: int = 3) -> DataFrame:
    """Similar-item lists with the other item's author, name and counters; servable items only."""
    c = content.where(F.col("ugc_type") == servable_type).select(
        F.col("id").alias("other"), "author", "name", "play", "praise")
    j = pairs.join(c, "other")
    w = Window.partitionBy("id").orderBy(F.col("play").desc(), F.col("other").asc())
    return j.select("id", F.row_number().over(w).cast("int").alias("pos"), "other", "author", "name", "play", "praise")


# ---------------------------------------------------------------- candidates and scores

def latest_per_user(ratings: DataFrame, n: int = 1) -> DataFrame:
    """Each user's ``n`` latest ratings by ts, ties by the greater mid; ``recent_rank`` 1 is the latest."""
    w = Window.partitionBy("uid").orderBy(F.col("ts").desc(), F.col("mid").desc())
    return ratings.withColumn("recent_rank", F.row_number().over(w)).where(F.col("recent_rank") <= n)


def unseen_candidates(triggers: DataFrame, sims: DataFrame, ratings: DataFrame, n: int = 20, run: int = 32) -> DataFrame:
    """The ``n`` most similar neighbours of each trigger movie that its user never rated.

    A user who rated ``r`` movies needs at most the first ``n + r`` neighbours. Lists are therefore cut into runs of
    ``run`` places, and a user is joined with the runs that can matter.
    """
    rated = ratings.select("uid", "mid").distinct()
    order = Window.partitionBy("mid").orderBy(F.round(F.col("sim"), 9).desc(), F.col("other").asc())
    lists = sims.select(F.col("mid").alias("trigger"), F.col("other").alias("mid"), "sim",
                        F.floor((F.dense_rank().over(order) - 1) / run).alias("_run"))
    last = F.floor((n - 1 + F.coalesce("_rated", F.lit(0))) / run)
    users = (triggers.select("uid", F.col("mid").alias("trigger"))
             .join(rated.groupBy("uid").agg(F.count("*").alias("_rated")), "uid", "left")
             .select("uid", "trigger", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_run")))
    unseen = users.join(lists, ["trigger", "_run"]).drop("_run").join(rated, ["uid", "mid"], "left_anti")
    w = Window.partitionBy("uid").orderBy(F.round(F.col("sim"), 9).desc(), F.col("mid").asc())
    return (unseen.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("uid", "rank", "mid", "sim"))


def score_candidates(candidates: DataFrame, recent: DataFrame, sims: DataFrame, min_sim: float = 0.7) -> DataFrame:
    """avg(sim * score) + log10(max(1, high)) - log10(max(1, low)) over pairs with sim above ``min_sim``.

    ``recent`` holds (uid, r_mid, score). Pairs are an equi-join on the user,
    then on the (candidate, recent movie) similarity.
    """
    pairs = (candidates.select("uid", "mid")
             .join(recent.select("uid", "r_mid", "score"), "uid")
             .join(sims.select("mid", F.col("other").alias("r_mid"), "sim"), ["mid", "r_mid"])
             .where(F.col("sim") > min_sim))
    agg = pairs.groupBy("uid", "mid").agg(
        F.avg(F.col("sim") * F.col("score")).alias("base"),
        F.count_if(F.col("score") > 3).alias("high"),
        F.count_if(F.col("score") <= 3).alias("low"))
    return agg.select("uid", "mid", (F.col("base") + F.log10(F.greatest(F.lit(1), "high"))
                                     - F.log10(F.greatest(F.lit(1), "low"))).alias("value"))
