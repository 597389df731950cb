"""Small general jobs: selection, grouped sums over a joined dimension, elapsed-time features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, predicate: Column, columns: list[str], order: list[Column] | None = None) -> DataFrame:
    """Selection, projection and (optionally) ordering; rows where the predicate is null are dropped."""
    out = df.where(F.coalesce(predicate, F.lit(False))).select(*columns)
    return out.orderBy(*order) if order else out


def sum_by_dimension(fact: DataFrame, dim: DataFrame, on: str, by: str, measure: str) -> DataFrame:
    """Inner equi-join of a fact to a dimension and the measure summed by a dimension attribute.

    The sum is also taken per join key before the join, so only one row per
    key meets the dimension however many fact rows share it.
    """
    pre = fact.groupBy(on).agg(F.sum(measure).alias("_part"))
    return pre.join(dim.select(on, by), on, "inner").groupBy(by).agg(F.sum("_part").alias(measure))


def elapsed_time_features(df: DataFrame, start: str, end: str) -> DataFrame:
    """Whole days from ``start`` to ``end`` rounded up and never negative, and seconds since midnight of ``end``."""
    ms = F.unix_millis(F.col(end)) - F.unix_millis(F.col(start))
    days = F.greatest(F.lit(0), F.ceil(ms / F.lit(86_400_000))).cast("bigint")
    secs = (F.unix_seconds(F.col(end)) - F.unix_seconds(F.date_trunc("day", F.col(end)))).cast("bigint")
    return df.withColumn("elapsed_days", days).withColumn("seconds_since_midnight", secs)
