"""Reading the raw tables of a folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers return
lazy DataFrames so that column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table. Days and hours are defined in UTC, so the session time zone is pinned to UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key where rows equal in the key are copies of each other."""
    return df.dropDuplicates(keys)
