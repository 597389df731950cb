"""The factorisation of high rank against MLlib's own passes, and its best movies against all products."""

import numpy as np

from marketlens.operators import  recommend


def _factors(df):
    return {r.id: np.array(r.features) for r in df.collect()}


def test_users_who_rated_all_near_neighbours_get_those_after_them(spark):
    sims = spark.createDataFrame([(0, m, 1 - m / 100) for m in range(1, 30)], "mid long, other long, sim double")
    ratings = spark.createDataFrame([(1, m) for m in range(11)] + [(2, 0)], "uid long, mid long")
    triggers = spark.createDataFrame([(1, 0), (2, 0)], "uid long, mid long")
    found = recommend.unseen_candidates(triggers, sims, ratings, 3, run=2)
    assert {(r.uid, r["rank"]): r.mid for r in found.collect()} == {(1, 1): 11, (1, 2): 12, (1, 3): 13, (2, 1): 1, (2, 2): 2, (2, 3): 3}


def test_sparse_pairs_equal_those_of_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(0, 4, size=(60, 8)) * (rng.random((60, 8)) < 0.4)
    vectors[40:50] = vectors[0]
    rows = [(i, f"t{t}", float(v)) for i, row in enumerate(vectors) for t, v in enumerate(row) if v]
    weights = spark.createDataFrame(rows, "id long, term string, weight double")
    unit = vectors / np.maximum(np.sqrt((vectors ** 2).sum(1)), 1e-12)[:, None]
    sims = unit @ unit.T
    for limit in (0.61, 0.9):
        want = {(i, j) for i in range(60) for j in range(60) if i != j and sims[i, j] > limit}
        assert {(r.id, r.other) for r in recommend.cosine_pairs_sparse(weights, limit).collect()} == want
        lists = recommend.ranked_lists(recommend.cosine_pairs_sparse(weights, limit, 3), "id", "other", "sim", 3)
        assert {(r.id, r["rank"]): r.other for r in lists.collect()} == {
            (i, k + 1): j for i in range(60)
            for k, j in enumerate(sorted((j for a, j in want if a == i), key=lambda j: (-round(sims[i, j], 9), j))[:3])}


def test_sparse_pairs_are_found_once_however_a_term_is_dealt(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(1, 4, size=(40, 5)) * (rng.random((40, 5)) < 0.7)
    rows = [(i, f"t{t}", float(v)) for i, row in enumerate(vectors) for t, v in enumerate(row) if v]
    weights = spark.createDataFrame(rows, "id long, term string, weight double")
    unit = vectors / np.maximum(np.sqrt((vectors ** 2).sum(1)), 1e-12)[:, None]
    sims = unit @ unit.T
    want = sorted((i, j) for i in range(40) for j in range(40) if i != j and sims[i, j] > 0.71)
    assert sorted((r.id, r.other) for r in recommend.cosine_pairs_sparse(weights, 0.71, block_rows=4).collect()) == want
