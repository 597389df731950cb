"""File, catalog and JDBC readers and writers.

Every reader declares its schema (JSON may infer one when asked) and keeps
rows that fail to parse in a corrupt-record column instead of failing the
job. Writers that replace a dataset write a new version folder and never
overwrite the folder being read.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import checkpoint_root

CORRUPT = "_corrupt_record"


# ---------------------------------------------------------------- readers

def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of a file, folder or glob with the base name of their file: ``(file, line)``."""
    df = spark.read.text(paths)
    return df.select(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file"),
                     F.col("value").alias("line"))


def load_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str,
                   trim: bool = False) -> DataFrame:
    """Positional text with no quoting, typed by ``schema``.

    A line whose fields do not fit the schema keeps its text in
    ``_corrupt_record`` (null for good lines); ``trim`` strips string fields.
    """
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with_corrupt = StructType(list(st.fields) + [StructType.fromDDL(f"{CORRUPT} string").fields[0]])
    df = (spark.read.option("sep", sep).option("quote", "").option("escape", "").option("header", "false")
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
          .option("ignoreLeadingWhiteSpace", str(trim).lower()).option("ignoreTrailingWhiteSpace", str(trim).lower())
          .schema(with_corrupt).csv(path))
    return df


def read_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Headerless CSV as string columns named by position."""
    schema = ", ".join(f"`{n}` string" for n in names)
    return spark.read.option("header", "false").schema(schema).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; an absent field is null. Without a schema one is inferred from the data."""
    r = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    return (r.schema(schema) if schema is not None else r).json(path)


def read_labeled_points(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM training data as ``(label, features)``."""
    r = spark.read.format("libsvm")
    if num_features:
        r = r.option("numFeatures", str(num_features))
    return r.load(path)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """A table, or a query when the text starts with SELECT, from a JDBC source.

    With ``partition_column`` and bounds the read is split into ``partitions``
    parallel range queries. Needs the driver on the classpath and a reachable
    database; it is not exercised by the tests here.
    """
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if table_or_query.lstrip().lower().startswith("select"):
        return r.option("query", table_or_query).load()
    r = r.option("dbtable", table_or_query)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower))
             .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return r.load()


def scan_with_predicate(spark: SparkSession, path: str, columns: list[str], predicate) -> DataFrame:
    """Two or more columns of the rows matching ``predicate``, with the filter handed to the scan."""
    return spark.read.parquet(path).where(predicate).select(*columns)


# ---------------------------------------------------------------- writers

def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 100,
                partitions: int = 4) -> None:
    """Append rows to a JDBC table in ``partitions`` parallel writers (no transaction across them)."""
    w = df.repartition(partitions).write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    w = w.option("batchsize", str(batchsize))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Rows as delimited text part files, no quoting, nulls as empty fields; an existing output is left alone."""
    df.write.mode("errorifexists").option("sep", sep).option("quote", "").option("escape", "").option(
        "header", "false").csv(path)


def write_by_key_suffix(df: DataFrame, path: str, key: str, n: int = 5, bucket_col: str = "bucket") -> None:
    """Each row in output partition ``last digit of key mod n`` (a ``bucket=`` folder per value)."""
    digit = F.substring(F.col(key), -1, 1)
    out = df.withColumn(bucket_col, F.when(digit.rlike("^[0-9]$"), F.pmod(digit.cast("int"), F.lit(n))))
    out.write.mode("errorifexists").partitionBy(bucket_col).parquet(path)


def write_topics(df: DataFrame, path: str, topic_col: str, key_col: str | None = None) -> None:
    """Each row serialised as JSON into the folder of the topic it names (a file-backed topic)."""
    cols = [c for c in df.columns if c != topic_col]
    out = df.select(F.col(topic_col).alias("topic"),
                    (F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")).alias("key"),
                    F.to_json(F.struct(*cols)).alias("value"))
    out.write.mode("append").partitionBy("topic").parquet(path)


def replace_collection(df: DataFrame, root: str, name: str) -> str:
    """Write a new version of a collection; readers take the latest complete version.

    The version being read is never overwritten: each write goes to its own
    folder, and a version counts once Spark's commit has written ``_SUCCESS``.
    """
    path = os.path.join(root, name, f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").parquet(path)
    return path


def read_collection(spark: SparkSession, root: str, name: str) -> DataFrame:
    versions = sorted(p for p in _list_dirs(spark, os.path.join(root, name)) if p.rsplit("/", 1)[-1].startswith("v="))
    done = [p for p in versions if _exists(spark, os.path.join(p, "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return spark.read.parquet(done[-1])


def append_documents(df: DataFrame, path: str, as_of, time_col: str = "create_time") -> None:
    """Append documents, filling a missing creation time with ``as_of``."""
    out = df if time_col in df.columns else df.withColumn(time_col, F.lit(None).cast("timestamp"))
    out.withColumn(time_col, F.coalesce(F.col(time_col), F.lit(as_of).cast("timestamp"))).write.mode(
        "append").parquet(path)


def catalog_query(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# ---------------------------------------------------------------- file-system helpers (Hadoop API, any scheme)

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


# ---------------------------------------------------------------- keyed and partitioned outputs

def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append only rows whose key is not stored at ``path`` yet, so a rerun over the same rows adds none.

    Returns the rows appended. The stored keys are read with a left anti-join,
    a shuffle on the key rather than a lookup per row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    fresh = df.dropDuplicates(keys)
    if _exists(spark, path):
        fresh = fresh.join(spark.read.parquet(path).select(*keys), keys, "left_anti")
    fresh = fresh.checkpoint(eager=True)
    w = fresh.write.mode("append")
    (w.partitionBy(*partition_by) if partition_by else w).parquet(path)
    return fresh


def write_ingested_logs(tagged: DataFrame, valid_root: str, quarantine: str) -> None:
    """Valid log lines into one folder per topic; rejected lines with their reason into a quarantine folder.

    Both are keyed by ``line_id``, so rerunning over the same lines adds nothing.
    """
    append_new(tagged.where(F.col("topic").isNotNull()).select("line_id", "line", "topic"), valid_root,
               ["line_id"], ["topic"])
    append_new(tagged.where(F.col("topic").isNull()).select("line_id", "line", "reject_reason"), quarantine,
               ["line_id"])


def write_event_tables(typed: DataFrame, root: str) -> None:
    """One folder for each ``event_name``, partitioned by ``dt``; a rerun over the same lines adds no rows."""
    append_new(typed, root, ["line_id", "event_index"], ["event_name", "dt"])


def read_event_table(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """One event's table with its own columns; only its folder is read."""
    return spark.read.parquet(root).where(F.col("event_name") == name).select(*columns)


def replace_days(rows: DataFrame, store: str, day_col: str = "dt", days: list | None = None) -> DataFrame:
    """Store ``rows`` by day and return them as stored; each of their days replaces what the store had for it.

    ``days`` names further days that are replaced even if ``rows`` has none for them. Every load goes to a folder of
    its own, and counts once the list of its days is written; nothing is overwritten or deleted.
    """
    spark = rows.sparkSession
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{store}/rows/load={load}"
    rows.hint("rebalance", day_col).write.mode("errorifexists").partitionBy(day_col).parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    named = spark.createDataFrame([(d, 0) for d in days or []], "day date, n bigint")
    counts = written.groupBy(F.col(day_col).alias("day")).agg(F.count("*").alias("n")).unionByName(named)
    counts.groupBy("day").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(f"{store}/days/load={load}")
    return written


def read_days(spark: SparkSession, store: str, schema: StructType | str, day_col: str = "dt") -> DataFrame:
    """The rows that the latest load of each day stored. The list of days, one row each, is read first."""
    loads = [p for p in _list_dirs(spark, f"{store}/days") if _exists(spark, f"{p}/_SUCCESS")]
    if not loads:
        return spark.createDataFrame([], schema)
    days = spark.read.option("basePath", f"{store}/days").schema("day date, n bigint, load string").parquet(*loads)
    latest = days.groupBy("day").agg(F.max_by("n", "load").alias("n"), F.max("load").alias("load")).where("n > 0").collect()
    if not latest:
        return spark.createDataFrame([], schema)
    paths = [f"{store}/rows/load={r['load']}/{day_col}={r['day'] or '__HIVE_DEFAULT_PARTITION__'}" for r in latest]
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = spark.read.option("basePath", f"{store}/rows").schema(StructType([*st.fields, *StructType.fromDDL("load string")]))
    return rows.parquet(*paths).select(*st.names)


def publish_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Store several tables and switch readers to all of them at once.

    Each table is written as a new version. One manifest then names the version of every table; until it is complete,
    readers get the tables of the manifest before it.
    """
    spark = next(iter(tables.values())).sparkSession
    paths = [(name, replace_collection(df, root, name)) for name, df in tables.items()]
    replace_collection(spark.createDataFrame(paths, "name string, path string").coalesce(1), root, "manifest")


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables that the latest complete manifest names, all from the same call of ``publish_tables``."""
    return {r["name"]: spark.read.parquet(r["path"]) for r in read_collection(spark, root, "manifest").collect()}


def index_by_day(docs: DataFrame, root: str, id_col: str, day_col: str, version_col: str) -> None:
    """Index documents by id into one partition per day; a later version of an id supersedes it.

    Versions are appended, never rewritten; ``read_day_index`` folds them.
    """
    docs.write.mode("append").partitionBy(day_col).parquet(root)


def read_day_index(spark: SparkSession, root: str, id_col: str, day_col: str, version_col: str) -> DataFrame:
    """The latest version of each (day, id) document."""
    docs = spark.read.parquet(root)
    cols = [c for c in docs.columns if c not in (id_col, day_col)]
    latest = docs.groupBy(day_col, id_col).agg(F.max_by(F.struct(*cols), F.col(version_col)).alias("d"))
    return latest.select(day_col, id_col, "d.*")


def load_ratings_collection(ratings: DataFrame, movies: DataFrame, root: str) -> tuple[str, str]:
    """Ratings of known movies with a score into a new collection version; the rest set aside with a reason."""
    known = movies.select("mid").distinct()
    tagged = ratings.join(known.withColumn("_known", F.lit(True)), "mid", "left")
    reason = F.when(F.col("score").isNull(), "score is null").when(F.col("_known").isNull(), "unknown movie")
    tagged = tagged.withColumn("reason", reason).drop("_known")
    good = replace_collection(tagged.where(F.col("reason").isNull()).drop("reason"), root, "ratings")
    bad = replace_collection(tagged.where(F.col("reason").isNotNull()), root, "ratings_rejected")
    return good, bad
