"""Removing lines that many documents share, with counts kept in levelled sorted runs.

A run holds the line keys of one batch of documents, sorted, with the number of documents that have each. When
``FANOUT`` runs of a level exist they are merged into one run of the next level, so that a store fed daily keeps few
runs and rewrites a key only a logarithmic number of times. A batch is cleaned by joining its keys with the runs.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.expressions import SPACES, text_key
from marketlens.llm.storage import stored
from marketlens.session import work_dir
from marketlens.sources.files import read_collection, replace_collection

FANOUT = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """64-bit hash of each line, without white space at its ends and with ASCII letters in lower case.

    Null stands for a blank line, which has no key.
    """
    lines = F.split(F.translate(text, UPPER, LOWER), "\n")
    keys = F.transform(lines, lambda line: F.btrim(line, F.lit(SPACES)))
    return F.transform(keys, lambda key: F.when(key != "", F.xxhash64(key)))


def keyed(df: DataFrame, text_col: str) -> DataFrame:
    """Stored line keys of each document, beside the two hashes of its text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return stored(df.select(*text_key(text), line_keys(text).alias("keys")), "line-keys")


class LineRuns:
    """How many documents have each line, over all batches added so far, in a store that later sessions can open again.

    All runs are partitions of one table, bucketed and sorted by line, so runs are merged and read without a shuffle.
    A manifest lists the runs in use by level; a run that a lost job left behind is never read.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        """Open the store in ``folder``, or start one there; by default in a new folder.

        A new store has as many buckets as the session has shuffle partitions.
        """
        self.spark, self.folder = spark, folder or work_dir(spark, "line-runs")
        self.table = f"line_runs_{uuid.uuid4().hex}"
        self.levels: list[list[str]] = [[]]
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        try:
            known = read_collection(spark, self.folder, "manifest").orderBy("level", "run").collect()
        except FileNotFoundError:
            known = []
        for r in known:
            self.levels += [[] for _ in range(r["level"] + 1 - len(self.levels))]
            self.levels[r["level"]].append(r["run"])
            self.buckets = r["buckets"]
        location = f"{self.folder}/runs".replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.table} (line BIGINT, documents BIGINT, run STRING) USING parquet PARTITIONED BY (run) "
                  f"CLUSTERED BY (line) SORTED BY (line) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        if known:
            spark.catalog.recoverPartitions(self.table)

    def add(self, keys: DataFrame, batches: int = 1) -> None:
        """Add documents given by their ``keys``; a large table is dealt into several batches in one pass."""
        rows = keys.select(F.pmod("t1", F.lit(batches)).alias("batch"), F.explode(F.array_distinct("keys")).alias("line"))
        counts = rows.where("line IS NOT NULL").groupBy("line").agg(
            F.array(*[F.count_if(F.col("batch") == b) for b in range(batches)]).alias("counts"))
        names = [uuid.uuid4().hex for _ in range(batches)]
        runs = counts.select("line", F.posexplode("counts").alias("batch", "documents")).where("documents > 0")
        self._write(runs.select("line", "documents", F.array(*map(F.lit, names))[F.col("batch")].alias("run")))
        for name in names:
            self.levels[0].append(name)
            self._compact()
        listed = [(level, run, self.buckets) for level, runs in enumerate(self.levels) for run in runs]
        manifest = self.spark.createDataFrame(listed, "level int, run string, buckets int")
        replace_collection(manifest.coalesce(1), self.folder, "manifest")

    def _write(self, runs: DataFrame) -> None:
        runs.write.mode("append").format("parquet").partitionBy("run").bucketBy(self.buckets, "line").sortBy("line").saveAsTable(self.table)

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= FANOUT:
                merged = uuid.uuid4().hex
                self._write(self.counts(runs).withColumn("run", F.lit(merged)))
                self.levels[level] = []
                self.levels[level + 1:level + 2] = [[*(self.levels + [[]])[level + 1], merged]]

    def counts(self, runs: list[str] | None = None) -> DataFrame:
        """``(line, documents)`` over the given runs, or all."""
        runs = [run for level in self.levels for run in level] if runs is None else runs
        return self.spark.table(self.table).where(F.col("run").isin(runs)).groupBy("line").agg(F.sum("documents").alias("documents"))

    def common(self, min_documents: int) -> DataFrame:
        """Column ``line``: the keys that at least ``min_documents`` documents have."""
        return self.counts().where(F.col("documents") >= min_documents).select("line")


def without_common_lines(df: DataFrame, text_col: str, keys: DataFrame, common: DataFrame) -> DataFrame:
    """``df`` with the common lines cut out of ``text_col``, and two more columns ``n_lines`` and ``n_dropped``.

    ``keys`` are the documents' own, from ``keyed``.
    """
    at = keys.select("t1", "t2", F.posexplode("keys").alias("at", "line")).where("line IS NOT NULL")
    gone = at.join(common, "line", "left_semi").groupBy("t1", "t2").agg(F.collect_set("at").alias("gone"))
    gone = stored(gone, "common-lines")  # the join below can then be split where a text has very many copies
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    rows = df.select(F.struct("*").alias("row")).select("row", *text_key(text)).join(gone, ["t1", "t2"], "left")
    lines = rows.select("row", F.split(text, "\n").alias("lines"), F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
    kept = "array_join(transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\n')"
    others = [c for c in df.columns if c not in ("n_lines", "n_dropped")]
    return lines.select(
        *(F.expr(kept).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in others),
        F.size("lines").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"))


def drop_common_lines(df: DataFrame, text_col: str, min_documents: int = 10, batches: int = FANOUT) -> DataFrame:
    """Drop every line whose key is found in at least ``min_documents`` documents of ``df``, in all of them.

    The other lines stay, joined by line feeds. A null or empty text counts as one blank line and becomes the empty
    text; blank lines are never dropped. A line repeated within a document counts once, a repeated row each time.
    Columns ``n_lines`` and ``n_dropped`` are added, or replaced; all others stay as they are.
    """
    keys = keyed(df, text_col)
    runs = LineRuns(df.sparkSession)
    runs.add(keys, batches)
    return without_common_lines(df, text_col, keys, runs.common(min_documents))
