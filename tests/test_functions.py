"""Column helpers: exact cents, strict time parsing, integer parsing."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions.money import from_cents, share_cents, to_cents
from marketlens.functions.text import parse_int
from marketlens.functions.times import iso_offset_to_ts, millis_text_to_ts, strict_date, wall_clock_to_ts


def test_shares_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2000, 1000, 3000), (-125, 1, 10), (125, 1, 10), (5, 1, 0)], "t long, p long, w long")
    got = [r[0] for r in df.select(share_cents(F.col("t"), F.col("p"), F.col("w"))).collect()]
    assert got == [Decimal(667), Decimal(-13), Decimal(13), None]


def test_cents_round_trip(spark):
    df = spark.createDataFrame([(Decimal("747.49"),), (Decimal("0.01"),)], "m decimal(18,2)")
    assert [r[0] for r in df.select(from_cents(to_cents(F.col("m")))).collect()] == [Decimal("747.49"), Decimal("0.01")]


def test_times_are_strict(spark):
    df = spark.createDataFrame([("2026-01-02T01:59:25+08:00", "2026-02-30", "1767240250853", "2026-01-01 02:18:08"),
                                ("2026-01-02T24:00:00+08:00", "2026-1-3", "17672402508x", "2026-01-01 25:00:00")],
                               "iso string, d string, ms string, wall string")
    rows = df.select(iso_offset_to_ts(F.col("iso")), strict_date(F.col("d")), millis_text_to_ts(F.col("ms"), 13),
                     wall_clock_to_ts(F.col("wall"))).collect()
    assert rows[0][0] == dt.datetime(2026, 1, 1, 17, 59, 25) and rows[0][1] is None
    assert rows[0][2] == dt.datetime(2026, 1, 1, 4, 4, 10, 853000) and rows[0][3] == dt.datetime(2026, 1, 1, 2, 18, 8)
    assert all(v is None for v in rows[1])


def test_whole_numbers_after_trimming_spaces(spark):
    df = spark.createDataFrame([(" 34 ",), ("+7",), ("-2",), ("3.5",), ("",), ("abc",), (None,), ("99999999999",)],
                               "a string")
    assert [r[0] for r in df.select(parse_int(F.col("a"))).collect()] == [34, 7, -2, None, None, None, None, None]
