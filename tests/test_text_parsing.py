"""Strict parsing of field text: what parses, and what becomes NULL instead of failing."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from hackney.functions import text_parsing as P

TIMES = [
    ("2016-01-15 08:12:00", dt.datetime(2016, 1, 15, 8, 12)),
    ("2016-01-15T08:12:00", dt.datetime(2016, 1, 15, 8, 12)),
    ("2016-01-15 08:12:00.123456", dt.datetime(2016, 1, 15, 8, 12, 0, 123456)),
    ("2016-01-15 08:12:00.5", dt.datetime(2016, 1, 15, 8, 12, 0, 500000)),
    ("2016-02-29 00:00:00", dt.datetime(2016, 2, 29)),
    ("2016-02-30 01:00:00", None),
    ("2015-02-29 01:00:00", None),
    ("2016-01-01 25:10:00", None),
    ("2016-01-01 24:00:00", None),
    ("0000-01-01 00:00:00", None),
    ("01/15/2016 08:12:00 AM", None),
    (" 2016-01-15 08:12:00", None),
    ("2016-01-15 08:12:00.1234567", None),
    ("2016-01-15", None),
    ("NULL", None),
    ("", None),
    (None, None),
]

NUMBERS = [
    ("12.5", 12.5),
    ("  12.5 ", 12.5),
    ("\t3\t", 3.0),
    ("-4", -4.0),
    (".5", 0.5),
    ("1e3", 1000.0),
    ("0.00", 0.0),
    ("1,5", None),
    ("abc", None),
    ("", None),
    ("   ", None),
    ("1.5d", None),
    ("0x1p3", None),
    (None, None),
]

INTEGERS = [("1", 1), (" 2 ", 2), ("-0", 0), ("1.0", None), ("abc", None), ("NaN", None), ("99999999999", None), ("", None)]


def _parse(spark, fn, values, text_type="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {text_type}")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


def test_times(spark):
    assert _parse(spark, P.parse_time, [t for t, _ in TIMES]) == [e for _, e in TIMES]


def test_numbers(spark):
    assert _parse(spark, P.parse_number, [t for t, _ in NUMBERS]) == [e for _, e in NUMBERS]


def test_nan_parses_as_nan(spark):
    (v,) = _parse(spark, P.parse_number, ["NaN"])
    assert math.isnan(v)


def test_integers(spark):
    assert _parse(spark, P.parse_integer, [t for t, _ in INTEGERS]) == [e for _, e in INTEGERS]


@pytest.mark.parametrize("text,blank", [("", True), ("  ", True), (None, True), (" x ", False), ("NULL", False)])
def test_blank(spark, text, blank):
    assert _parse(spark, P.is_blank, [text]) == [blank]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_never_fails(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        junk = ["9" * 400, "2016-13-45 99:99:99", "-" * 50, "Ｙ", "1e999"]
        assert len(_parse(spark, P.parse_number, junk)) == len(junk)
        assert _parse(spark, P.parse_time, junk) == [None] * len(junk)
        assert _parse(spark, P.parse_integer, junk) == [None] * len(junk)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_durations_are_wall_clock_in_every_session_zone(spark, zone):
    import datetime as dt

    from pyspark.sql import functions as F

    from hackney.functions import trip_fields as TF

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        pairs = [
            ("2016-03-13 01:55:00.9", "2016-03-13 02:30:00.1", 2100),  # end inside a spring-forward gap
            ("2016-03-27 02:30:00", "2016-03-27 03:40:00", 4200),
            ("2016-11-06 01:30:00", "2016-11-06 01:40:00.5", 600),
            ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.2", 1),  # each end floored before subtracting
            ("2016-01-01 00:00:00.9", "2015-12-31 23:59:59.1", -1),
        ]
        df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        got = [r[0] for r in df.select(TF.whole_seconds_between("a", "b")).collect()]
        assert got == [want for _, _, want in pairs]
        parts = df.select(TF.pickup_date("a"), TF.pickup_hour("a"), TF.month_text("a"), TF.iso_weekday("a")).collect()
        assert [tuple(r) for r in parts][:2] == [
            (dt.date(2016, 3, 13), 1, "2016-03", 7),
            (dt.date(2016, 3, 27), 2, "2016-03", 7),
        ]
        instants = df.select(TF.as_wall_clock(TF.as_instant("a")).alias("x"), "a").collect()
        assert all(r.x == r.a for r in instants)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
