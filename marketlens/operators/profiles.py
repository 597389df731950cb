"""Registered users and merged user profiles.

Ages arrive as typed text. Users are the latest registration per uid; a
re-registration replaces the earlier one. Profile columns written by
separate jobs are merged without one job's columns overwriting another's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import parse_int


def parsed_age(col: Column | None = None) -> Column:
    """Age text (the ``age`` column by default) trimmed of spaces and read as a whole number, else null."""
    return parse_int(F.col("age") if col is None else col)


def latest_registrations(regs: DataFrame) -> DataFrame:
    """One registration per uid: the latest by created_at, ties by the greatest email.

    An aggregate with ``max_by``: combined map-side, so a user with very many
    registrations is not sorted in one task.
    """
    cols = [c for c in regs.columns if c != "uid"]
    last = regs.groupBy("uid").agg(F.max_by(F.struct(*cols), F.struct("created_at", "email")).alias("r"))
    return last.select("uid", *[F.col(f"r.{c}").alias(c) for c in cols])


def adult_registrations(regs: DataFrame, min_age: int = 21) -> DataFrame:
    x = regs.select("uid", "created_at", "name", parsed_age().alias("age"))
    return x.where(F.col("age") > min_age)


def birth_decade_cohorts(regs: DataFrame, as_of: str) -> DataFrame:
    users = latest_registrations(regs)
    by = F.year(F.lit(as_of).cast("date")) - parsed_age()
    cohort = (F.when(by.isNull() | (by < 1940), "unknown")
              .when(by >= 2010, "2010s+")
              .otherwise(F.concat((F.floor(by / 10) * 10).cast("int").cast("string"), F.lit("s"))))
    return users.select("uid", by.cast("int").alias("birth_year"), cohort.alias("cohort"))


def _ages_in_range(regs: DataFrame, lo: int, hi: int) -> DataFrame:
    users = latest_registrations(regs).select("uid", parsed_age().alias("age"))
    return users.where(F.col("age").between(lo, hi))


def registered_age_stats(regs: DataFrame, lo: int = 20, hi: int = 40) -> DataFrame:
    a = _ages_in_range(regs, lo, hi)
    return a.agg(F.count("age").alias("users"), F.min("age").alias("min_age"), F.max("age").alias("max_age"),
                 F.avg("age").alias("avg_age"), F.sum("age").cast("bigint").alias("sum_age"))


def age_buckets(regs: DataFrame, lo: int = 20, hi: int = 40) -> DataFrame:
    counts = _ages_in_range(regs, lo, hi).groupBy("age").agg(F.count("*").alias("users"))
    # at most hi - lo + 1 rows reach this window
    rank = F.row_number().over(Window.orderBy(F.col("users").desc(), F.col("age").asc()))
    return counts.select("age", "users", rank.cast("int").alias("rank"))


def daily_registration_counts(regs: DataFrame) -> DataFrame:
    return regs.groupBy(F.to_date("created_at").alias("init_date")).agg(F.count("*").alias("n"))


def truncated_average(df: DataFrame, col: Column) -> DataFrame:
    """Integer division of the sum by the count, as a double; null with no values."""
    x = df.select(col.alias("v"))
    return x.agg(F.sum("v").alias("s"), F.count("v").alias("c")).select(
        F.when(F.col("c") > 0, F.expr("s div c")).cast("double").alias("avg_age"))


def average(df: DataFrame, col: Column) -> DataFrame:
    return df.select(col.alias("v")).agg(F.avg("v").cast("double").alias("avg_age"))


def sum_with_rejects(df: DataFrame, col: str) -> DataFrame:
    """Sum texts that wholly match ``-?\\d+``; collect the distinct others, sorted.

    Rejects are made distinct by a grouped aggregate before the single
    collecting step, so only distinct texts reach it.
    """
    x = df.where(F.col(col).isNotNull()).select(F.col(col).alias("t"))
    good = F.col("t").rlike(r"^-?[0-9]+$")
    summed = F.coalesce(F.sum(F.col("t").cast("decimal(38,0)")), F.lit(0))
    total = x.where(good).agg(summed.cast("bigint").alias("total"))
    rejects = (x.where(~good).groupBy("t").agg(F.lit(1).alias("_"))
               .agg(F.sort_array(F.collect_list("t")).alias("rejects")))
    both = total.unionByName(rejects, allowMissingColumns=True)
    return both.agg(F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce(F.max("rejects"), F.array().cast("array<string>")).alias("rejects"))


def merge_profiles(regs: DataFrame, keywords: DataFrame, brands: DataFrame) -> DataFrame:
    """One profile per uid from registration fields, keyword labels and brand labels.

    The three sources are stacked (union by name) and folded with one grouped
    aggregate, so there is one shuffle by uid and no outer joins. Each
    registration column takes the value of the latest registration where it is
    not null; an age is converted only then, so an unreadable one gives null.
    """
    reg = regs.select("uid", "created_at", "name", "age", "phone", "email", "address")
    parts = reg.unionByName(keywords.select("uid", "keywords"), allowMissingColumns=True).unionByName(
        brands.select("uid", F.col("favourite").alias("favourite_brand")), allowMissingColumns=True)

    def latest(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("created_at"), F.col(c).alias("v"))))["v"]

    return parts.where(F.col("uid").isNotNull()).groupBy("uid").agg(
        latest("name").alias("name"), parsed_age(latest("age")).alias("age"), latest("phone").alias("phone"),
        latest("email").alias("email"), latest("address").alias("address"),
        F.max("keywords").alias("keywords"), F.max("favourite_brand").alias("favourite_brand"))


def users_by_id(regs: DataFrame, ids: DataFrame) -> DataFrame:
    """User documents for a table of ids (column ``uid``), matched exactly."""
    docs = latest_registrations(regs).select("uid", "name", "age", "email", "created_at")
    return docs.join(ids.select("uid").distinct(), "uid", "left_semi")


def users_in_age_range(regs: DataFrame, lo: int, hi: int) -> DataFrame:
    docs = latest_registrations(regs).select("uid", "name", parsed_age().alias("age"))
    return docs.where(F.col("age").between(lo, hi))
