"""Dates, white space and rewritten feed files. The feed rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from railpulse.functions.timeparse import combine_date_time, parse_service_date, strip_space


def test_days_have_one_or_two_digits(spark):
    rows = spark.createDataFrame([("1MAR2022",), ("01mar2022",), ("001MAR2022",), (" 1MAR2022",), (None,)], "d string")
    day = dt.date(2022, 3, 1)
    assert [r[0] for r in rows.select(parse_service_date("d")).collect()] == [day, day, None, None, None]
    joined = rows.select(combine_date_time("d", F.lit("6:05:00"))).collect()
    assert [r[0] is not None for r in joined] == [True, True, False, False, False]


def test_all_white_space_is_stripped(spark):
    rows = spark.createDataFrame([("\t a b\r\n",), (" \n",), (None,)], "t string")
    assert [r[0] for r in rows.select(strip_space("t")).collect()] == ["a b", "", None]
