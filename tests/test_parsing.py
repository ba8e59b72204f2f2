"""Trimming and parsing of text cells, on values made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from estatepulse.functions.parsing import parse_date, parse_number
from estatepulse.functions.text import WHITESPACE_CHARS, strip_text


def test_any_whitespace_is_removed_at_both_ends(spark):
    ends = [*WHITESPACE_CHARS, "", "!", "~", "\x00", "\x7f", "é", "​"]
    cells = [left + middle + right for left in ends for middle in ("", "a b") for right in ends]
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", strip_text("cell").alias("found")).collect()
    assert {r.cell: r.found for r in rows} == {c: c.strip(WHITESPACE_CHARS) for c in cells}


def test_only_real_dates_and_finite_numbers_are_parsed(spark):
    dates = {"2024-2-29": dt.date(2024, 2, 29), " 2026-01-09 ": dt.date(2026, 1, 9), "2026-02-29": None, "2026-13-01": None,
             "2026-00-10": None, "2026-1": None, "12026-01-01": None, "2026-01-01 x": None, "": None}
    numbers = {"1e3": 1000.0, "\t-.5": -0.5, "5.": 5.0, "1e999": None, "-1e999": None, "NaN": None, "1d": None, "": None}
    for expected, parse in ((dates, parse_date), (numbers, parse_number)):
        rows = spark.createDataFrame([(c,) for c in expected], "cell string").select("cell", parse("cell").alias("found")).collect()
        assert {r.cell: r.found for r in rows} == expected


def test_dates_are_parsed_without_a_pattern(spark):
    """A parser with a pattern costs ten times as much as a cast, on every date cell of a portfolio."""
    cells = spark.range(1).select(F.col("id").cast("string").alias("cell"))
    plan = cells.select(parse_date("cell"))._jdf.queryExecution().optimizedPlan().toString()
    assert "yyyy" not in plan
