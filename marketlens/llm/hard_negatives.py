"""Hard negatives for training embedding models: for an anchor and one of its nearest rows of the same label, the rows of
other labels that score just below.

The best-scoring rows are found with lists that similar anchors share. Anchors are clustered; for each cluster, the
candidates are sorted once by an upper bound on their score with any member, from their angle to the cluster's centre less
the widest angle of a member. Every member walks that list from the top, and stops where the bound is below what it has
found: no later candidate can do better, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

#: Requests and candidates that one task compares, and candidates that a cluster's members look at in one step.
REQUESTS, CANDIDATES, STEP = 4096, 16_384, 512


def _norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and vectors of length one; a zero vector stays zero."""
    norm = np.sqrt((vectors * vectors).sum(1))
    return norm, vectors / np.where(norm > 0, norm, 1)[:, None]


def _clusters(unit: np.ndarray, passes: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Centres, and the number of each vector's, by spherical k-means from evenly spaced vectors."""
    count = max(1, int(np.sqrt(len(unit)) / 2))
    centres = unit[np.linspace(0, len(unit) - 1, count).astype(int)]
    for _ in range(passes):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        centres = np.where((sums != 0).any(1)[:, None], _norms(sums)[1], centres)
    return centres, (unit @ centres.T).argmax(1)


def _angles(unit: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit @ centre, -1, 1))


def best_of_lists(requests: dict[str, np.ndarray], candidates: dict[str, np.ndarray], k: int,
                  same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The ``k`` best candidates of each request whose score lies in its range, ties by smaller id.

    Returns row numbers of requests, candidates' ids, their scores, and how many scores were computed.
    """
    wanted, vectors = requests["v"], candidates["v"]
    norm, unit = _norms(wanted)
    lengths, directions = _norms(vectors)
    centres, cluster = _clusters(unit)
    found, looked_at = [], 0
    for number in np.unique(cluster):
        members = np.flatnonzero(cluster == number)
        widest = _angles(unit[members][norm[members] > 0], centres[number]).max(initial=0)
        bound = lengths * np.cos(np.maximum(_angles(directions, centres[number]) - widest, 0))
        shared = np.argsort(-bound, kind="stable")
        scores = np.full((len(members), k), -np.inf)
        ids = np.full((len(members), k), np.iinfo(np.int64).max)
        walking = np.arange(len(members))
        for start in range(0, len(shared), STEP):
            ahead = norm[members[walking]] * bound[shared[start]]
            enough = np.maximum(scores[walking, -1], requests["low"][members[walking]])
            walking = walking[ahead + 1e-9 * np.abs(ahead) + 1e-3 >= enough]  # room for rounding of the bound
            if not len(walking):
                break
            now, listed = members[walking], shared[start:start + STEP]
            score = wanted[now] @ vectors[listed].T
            looked_at += score.size
            fits = (requests["label"][now][:, None] == candidates["label"][listed]) == same_label
            fits &= (score >= requests["low"][now][:, None]) & (score <= requests["high"][now][:, None])
            fits &= (requests["anchor_id"][now][:, None] != candidates["id"][listed]) & (score >= scores[walking, -1][:, None])
            row, column = np.nonzero(fits)
            if not len(row):
                continue
            rows = np.r_[row, np.repeat(np.arange(len(walking)), k)]
            all_scores = np.r_[score[row, column], scores[walking].ravel()]
            all_ids = np.r_[candidates["id"][listed][column], ids[walking].ravel()]
            order = np.lexsort((all_ids, -all_scores, rows))
            place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            kept = order[place < k]
            scores[walking], ids[walking] = all_scores[kept].reshape(-1, k), all_ids[kept].reshape(-1, k)
        row, column = np.nonzero(scores > -np.inf)
        found.append((members[row], ids[row, column], scores[row, column]))
    rows, ids, scores = (np.concatenate(parts) for parts in zip(*found))
    return rows, ids, scores, looked_at


def _arrays(table: pa.Table) -> dict[str, np.ndarray]:
    columns = {name: table.column(name).to_numpy() for name in table.column_names if name != "v"}
    flat = table.column("v").combine_chunks().flatten().to_numpy()
    return columns | {"v": flat.reshape(len(table), -1)}


def _best(requests: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows ``(request, id, score)`` of each request, with their ``rank``.

    Requests are dealt into groups and so are candidates. Every pair of groups is one task, which returns at most ``k``
    rows for each request; vectors of another length are never compared.
    """
    groups = F.greatest(F.lit(1), F.ceil(requests.agg(F.count("*")).scalar() / REQUESTS)).cast("int")
    blocks = F.greatest(F.lit(1), F.ceil(vectors.agg(F.count("*")).scalar() / CANDIDATES)).cast("int")
    asked = requests.withColumn("dims", F.size("v")).withColumn("a", F.pmod(F.xxhash64("request"), groups).cast("int"))
    asked = asked.withColumn("b", F.explode(F.sequence(F.lit(0), blocks - 1)))
    offered = vectors.select(F.col("id").alias("id"), F.col("label").alias("label"), F.col("v").alias("v"), F.size("v").alias("dims"))
    offered = offered.withColumn("b", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    offered = offered.withColumn("a", F.explode(F.sequence(F.lit(0), groups - 1)))

    def compare(wanted: pa.Table, listed: pa.Table) -> pa.Table:
        if not len(wanted) or not len(listed):
            return pa.table({"request": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        wanted = _arrays(wanted.select(["request", "anchor_id", "label", "low", "high", "v"]))
        rows, ids, scores, _ = best_of_lists(wanted, _arrays(listed.select(["id", "label", "v"])), k, same_label)
        return pa.table({"request": wanted["request"][rows], "id": ids, "score": scores.astype(np.int64)})

    keys = ["dims", "a", "b"]
    near = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(compare, "request long, id long, score long")
    order = Window.partitionBy("request").orderBy(F.col("score").desc(), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """Rows ``(id, label, v)`` with components turned into whole numbers of ``1 / scale``, rounded down.

    Rows without an id, a label or a vector, and those with a component that is null or not finite, are left out. An id
    that occurs again counts once, with its smallest label and vector.
    """
    v = F.col(vector_col).cast("array<double>")
    whole = F.size(v) > 0
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(whole & finite, F.lit(False)))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.transform(v, lambda x: F.floor(x * scale).cast("double")).alias("v"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.*")


def mine(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, anchors: Column, positives: int = 5,
         negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same label, ``negatives`` rows of other labels.

    A row's score is its inner product with the anchor, in whole numbers (see ``usable``, which also says which rows take
    part). Negatives are the best-scoring rows with ``lowest`` to ``highest`` percent of the positive's score; ties go to
    the smaller id. ``anchors`` is a condition on ``id``. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; pairs without a negative, and empty tables, give no rows.
    """
    rows = stored(usable(vectors, id_col, label_col, vector_col), "whole-vectors")
    asked = rows.where(anchors).select(F.col("id").alias("request"), F.col("id").alias("anchor_id"), "label",
                                       F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), "v")
    near = _best(asked, rows, positives, True)
    # a range of scores that are none below zero is never empty only for positive ones and zero
    pairs = near.where(F.col("score") >= 0).select(
        F.col("request").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.monotonically_increasing_id().alias("request"))
    pairs = stored(pairs, "positive-pairs")
    asked = pairs.join(rows.withColumnRenamed("id", "anchor_id"), "anchor_id").select(
        "request", "anchor_id", "label", F.ceil(F.col("positive_score") * lowest / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * highest / 100).cast("double").alias("high"), "v")
    found = _best(asked, rows, negatives, False)
    return found.join(pairs, "request").select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                               F.col("id").alias("negative_id"), "positive_score",
                                               F.col("score").alias("negative_score"))
