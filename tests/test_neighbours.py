"""Nearest neighbours through the pivot index against plain distances between all points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.neighbours import PivotIndex


def plain_nearest(rows, queries, k):
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = {}
    for i, v in queries:
        far = np.sqrt(((points - np.array(v)) ** 2).sum(1))
        found[i] = [int(ids[j]) for j in np.lexsort((ids, far))[:k]]
    return found


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, v array<double>")


def nearest(index, queries, k):
    found = {}
    for r in sorted(index.nearest(queries, k).collect(), key=lambda r: (r.id, r.distance, r.other)):
        found.setdefault(r.id, []).append(r.other)
    return found


@pytest.fixture(scope="module")
def crowded():
    """Eight distant groups, a crowd of equal points that fills many parts, and a few points far from all others."""
    random = np.random.default_rng(5)
    groups = [random.normal(100 * g, 1, 6) for g in range(8)]
    points = [groups[i % 8] + random.normal(0, 1, 6) for i in range(400)]
    points += [groups[3]] * 200 + [random.normal(0, 900, 6) for _ in range(10)]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    return [r for r in rows if r[0] % 3], [r for r in rows if r[0] % 3 == 0]


def test_equals_plain_distances_with_ties_by_smaller_id(spark, crowded):
    rows, queries = crowded
    index = PivotIndex(table(spark, rows), block_rows=20)
    assert nearest(index, table(spark, queries), 7) == plain_nearest(rows, queries, 7)


def test_queries_skip_distant_cells(spark, crowded):
    rows, queries = crowded
    index = PivotIndex(table(spark, rows), block_rows=20)
    homes = index._placed(table(spark, queries)).select("id", "v", F.col("cell").alias("home"), F.lit(0).alias("chunk"))
    near = index.visits(homes.withColumn("bound", F.lit(5.0))).count()
    everything = index.visits(homes.withColumn("bound", F.lit(float("inf")))).count()
    assert everything == len(queries) * (len(index.cells) - 1) and near < everything / 3


def test_few_or_no_rows(spark):
    queries = table(spark, [(1, [0.0]), (2, [9.0])])
    assert nearest(PivotIndex(table(spark, [(5, [1.0]), (4, [1.0])]), block_rows=1), queries, 3) == {1: [4, 5], 2: [4, 5]}
    assert nearest(PivotIndex(table(spark, [])), queries, 3) == {}
    assert nearest(PivotIndex(table(spark, [(5, [1.0])])), queries.limit(0), 3) == {}
