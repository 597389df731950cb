"""Exact nearest neighbours by distance, with cells around pivots that most queries can skip.

Every row belongs to the cell of its nearest pivot. A query first looks at its own cell; the distance of the k-th row
found there bounds the search. By the triangle inequality, and because a row is never nearer to another pivot than to
its own, many cells cannot hold a row within that bound, and the query does not visit them. Cells are dealt into parts
of a bounded size, so neither a crowd of equal vectors nor a dense region lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = ["home", "chunk", "cell", "part"]
PAIRS = 200_000  # distances held at once


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0))


def _closest(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "other": [], "distance": []})]
        if len(queries) and len(rows):
            b, ids = np.vstack(rows["v"]), rows["id"].to_numpy()
            last = min(k, len(b)) - 1
            for start in range(0, len(queries), -(-PAIRS // len(b))):
                some = queries.iloc[start:start - (-PAIRS // len(b))]
                a, bound = np.vstack(some["v"]), some["bound"].to_numpy()
                rough = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
                # rounding of the matrix product must not decide between equally distant rows
                limit = np.partition(rough, last, axis=1)[:, last] + 1e-12 * ((a * a).sum(1) + (b * b).sum(1).max())
                query, row = np.nonzero(rough <= limit[:, None])
                exact = np.sqrt(((b[row] - a[query]) ** 2).sum(1))
                order = np.lexsort((ids[row], exact, query))
                place = np.arange(len(order)) - np.searchsorted(query, query)  # query is sorted already
                best = order[(place < k) & (exact[order] <= bound[query])]
                found.append(pd.DataFrame({"id": some["id"].to_numpy()[query[best]], "other": ids[row[best]], "distance": exact[best]}))
        return pd.concat(found[1:] or found)
    return run


class PivotIndex:
    """Rows ``(id bigint, v array<double>)`` in cells around pivots.

    The pivots are rows with the smallest hashes of their ids: one for each ``block_rows`` rows, ``max_pivots`` at most.
    They, and the row count and distance range of each cell, are all that leaves the cluster.
    """

    def __init__(self, rows: DataFrame, block_rows: int = 4096, max_pivots: int = 1024) -> None:
        self.block_rows = block_rows
        count = min(max_pivots, -(-rows.count() // block_rows))
        drawn = rows.orderBy(F.xxhash64("id"), "id").limit(count).collect()
        self.pivots = np.unique(np.array([r["v"] for r in drawn]), axis=0) if drawn else np.zeros((0, 0))
        self.rows = self._placed(rows).checkpoint() if drawn else None
        cells = self.rows.groupBy("cell").agg(F.count("*").alias("n"), F.min("reach").alias("low"),
                                              F.max("reach").alias("high")).orderBy("cell").collect() if drawn else []
        self.cells = pd.DataFrame([r.asDict() for r in cells], columns=["cell", "n", "low", "high"])

    def _placed(self, points: DataFrame) -> DataFrame:
        """Points with the cell of their nearest pivot and their distance from it."""
        pivots = self.pivots

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    far = _distances(np.vstack(batch["v"]), pivots)
                    yield batch.assign(cell=far.argmin(1), reach=far.min(1))
        return points.select("id", "v").mapInPandas(place, "id long, v array<double>, cell int, reach double")

    def _parts(self, cell_col: str, counts: dict[int, int]):
        """Into how many parts of at most about ``block_rows`` rows a cell is dealt."""
        parts = {c: -(-n // self.block_rows) for c, n in counts.items() if n > self.block_rows}
        if not parts:
            return F.lit(1)
        return F.coalesce(F.create_map(*[F.lit(int(x)) for item in parts.items() for x in item])[F.col(cell_col)], F.lit(1))

    def visits(self, queries: DataFrame) -> DataFrame:
        """The cells, other than its own, where a query ``(id, v, home, chunk, bound)`` may find a row within its bound."""
        pivots, cells = self.pivots, self.cells
        own = cells["cell"].to_numpy(dtype=int)
        low, high = cells["low"].to_numpy(), cells["high"].to_numpy()
        between = _distances(pivots, pivots[own])
        size = (np.sqrt((pivots[own] ** 2).sum(1)) + high).max()

        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                v, home = np.vstack(batch["v"]), batch["home"].to_numpy()
                far = _distances(v, pivots)
                near, far = far[np.arange(len(v)), home][:, None], far[:, own]
                scale = np.sqrt((v * v).sum(1))[:, None] + size
                with np.errstate(divide="ignore", invalid="ignore"):
                    beyond = (far ** 2 - near ** 2 - 1e-12 * scale ** 2) / (2 * between[home])
                least = np.fmax(np.maximum(far - high, low - far), beyond)
                # the slack covers the rounding of distances
                open_ = (least <= batch["bound"].to_numpy()[:, None] + 1e-6 * scale) & (own != home[:, None])
                yield batch.assign(cells=[own[row].tolist() for row in open_])
        chosen = queries.select("id", "v", "home", "chunk", "bound").mapInPandas(
            choose, "id long, v array<double>, home int, chunk int, bound double, cells array<int>")
        return chosen.select("id", "v", "home", "chunk", "bound", F.explode("cells").alias("cell"))

    def _search(self, visits: DataFrame, k: int) -> DataFrame:
        """The ``k`` nearest rows in each part of the visited cells."""
        parts = self._parts("cell", dict(zip(self.cells["cell"], self.cells["n"])))
        asked = visits.withColumn("part", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
        rows = self.rows.select("id", "v", "cell", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"))
        wanted = asked.select(*[F.col(c).alias(c) for c in BLOCK]).distinct()
        sent = rows.join(wanted, ["cell", "part"]).select("id", "v", *BLOCK)
        return asked.groupBy(*BLOCK).cogroup(sent.groupBy(*BLOCK)).applyInPandas(
            _closest(k), "id long, other long, distance double")

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """``(id, other, distance)``: the ``k`` nearest rows of each query ``(id, v)``, ties by smaller id; all, if fewer."""
        if self.rows is None:
            return queries.select("id", F.lit(None).cast("long").alias("other"), F.lit(None).cast("double").alias("distance")).limit(0)
        placed = self._placed(queries).withColumnRenamed("cell", "home").checkpoint()
        sizes = {r["home"]: r["count"] for r in placed.groupBy("home").count().collect()}
        placed = placed.select("id", "v", "home", F.pmod(F.xxhash64("id"), self._parts("home", sizes)).cast("int").alias("chunk"))
        first = _best(self._search(placed.withColumn("cell", F.col("home")).withColumn("bound", F.lit(float("inf"))), k), k)
        if len(self.cells) == 1:
            return first
        first = first.checkpoint()
        bound = first.groupBy("id").agg(F.when(F.count("*") == k, F.max("distance")).alias("bound"))
        bounded = placed.join(bound, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
        return _best(first.unionByName(self._search(self.visits(bounded).checkpoint(), k)), k)


def _best(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return found.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")
