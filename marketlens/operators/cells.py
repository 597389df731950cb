"""A versioned wide-column table kept as a long table of cell changes.

Cells are ``(row_key, family, qualifier, seq, op, value)``. A delete hides every
earlier version of its cell; reads return the newest versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]


def latest_cells(cells: DataFrame, versions: int = 1) -> DataFrame:
    """The newest ``versions`` puts of each cell after its latest delete.

    The delete horizon per cell is an aggregate; the version rank is a window
    with a rank filter, which Spark cuts per task before the shuffle.
    """
    horizon = cells.where(F.col("op") == "delete").groupBy(*CELL).agg(F.max("seq").alias("_del"))
    puts = cells.where(F.col("op") == "put").join(horizon, CELL, "left").where(
        F.col("_del").isNull() | (F.col("seq") > F.col("_del")))
    w = Window.partitionBy(*CELL).orderBy(F.col("seq").desc(), F.col("value").desc())
    return (puts.withColumn("version", F.row_number().over(w).cast("int")).where(F.col("version") <= versions)
            .select(*CELL, "version", "seq", "value"))


def scan_cells(cells: DataFrame, row_key: str | None = None, family: str | None = None,
               qualifier: str | None = None) -> DataFrame:
    cur = latest_cells(cells, 1)
    for name, val in (("row_key", row_key), ("family", family), ("qualifier", qualifier)):
        if val is not None:
            cur = cur.where(F.col(name) == val)
    return cur.select(*CELL, "seq", "value")


def cells_to_table(cells: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """One typed row per row key through a ``family:qualifier -> column`` mapping."""
    cur = scan_cells(cells).withColumn("_col", F.concat_ws(":", "family", "qualifier"))
    return cur.groupBy("row_key").agg(
        *[F.max(F.when(F.col("_col") == src, F.col("value"))).alias(dst) for src, dst in mapping.items()])
