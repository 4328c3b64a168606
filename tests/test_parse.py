import datetime

from pyspark.sql import functions as F

from tributary.functions.parse import (
    iso_date, text_to_boolean, text_to_double, text_to_long, utc_instant, wallclock_timestamp,
)
from tributary.functions.tags import tag_array


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_numbers_parse_strictly(spark):
    values = ["7", "7.5", "-2.5", " 12.5 ", "n/a", "", None, "1e5", "NaN", "7.", ".5", "+3"]
    assert one_column(spark, values, text_to_double) == [
        7.0, 7.5, -2.5, 12.5, None, None, None, None, None, 7.0, 0.5, 3.0]
    assert one_column(spark, values, text_to_long) == [
        7, None, None, None, None, None, None, None, None, None, None, 3]


def test_long_overflow_is_null(spark):
    assert one_column(spark, ["99999999999999999999"], text_to_long) == [None]


def test_booleans(spark):
    assert one_column(spark, ["TRUE", "false", "N", "1", None], text_to_boolean) == [
        True, False, None, None, None]


def test_wallclock_both_formats_and_bad_dates(spark):
    values = ["2024-03-10 02:30:00", "06/25/2024 04:23", " 2024-01-01 00:00:00 ",
              "2024-02-30 10:00:00", "2024-4-5 1:2:3", "13/01/2024 00:00", None]
    assert one_column(spark, values, wallclock_timestamp) == [
        datetime.datetime(2024, 3, 10, 2, 30), datetime.datetime(2024, 6, 25, 4, 23),
        datetime.datetime(2024, 1, 1), None, None, None, None]


def test_wallclock_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York; a wall-clock time still does.
        got = one_column(spark, ["2024-03-10 02:30:00"], wallclock_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime.datetime(2024, 3, 10, 2, 30)]


def test_dates_and_instants(spark):
    assert one_column(spark, ["2024-01-05", "2024-13-01", "x"], iso_date) == [
        datetime.date(2024, 1, 5), None, None]
    got = spark.createDataFrame([("2023-12-28T20:47:49.000Z",), ("bad",)], "s string").select(
        F.unix_seconds(utc_instant("s"))).collect()
    assert [r[0] for r in got] == [1703796469, None]


def test_tags_are_normalized(spark):
    df = spark.createDataFrame([('"Quinpel"| "quinpel" |""|[none]|"Ünïcode"',), ("[none]",)], "t string")
    got = [r[0] for r in df.select(tag_array("t")).collect()]
    assert got == [["quinpel", "quinpel", "ünïcode"], []]
