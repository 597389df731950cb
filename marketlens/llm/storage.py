"""Writing intermediate results to the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import work_dir


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read back.

    Later steps read the files: what they see no longer changes when a task is run again.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
