"""Column expressions: trimming, casing, status lookup, rates and date parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.functions import dates
from orderlake.functions import (
    chosen_format,
    format_fits,
    format_name,
    normalize_status,
    parse_with_format,
    rate,
    serial_to_text,
    serial_to_timestamp,
    slug,
    title_case,
    unicode_trim,
)


def test_unicode_trim_strips_all_white_space_only_at_the_ends(spark):
    rows = [("  Đã hủy\t",), ("　x  y ",), ("  ",), ("",), (None,), ("a",)]
    df = spark.createDataFrame(rows, "s string")
    out = [r[0] for r in df.select(unicode_trim("s")).collect()]
    assert out == ["Đã hủy", "x  y", "", "", None, "a"]
    twice = [r[0] for r in df.select(unicode_trim(unicode_trim("s"))).collect()]
    assert twice == out


def test_title_case_and_slug(spark):
    df = spark.createDataFrame([("social_shop",), ("b2b_portal",), ("Wholesale Desk",), (".archive",), (None,)], "s string")
    got = [tuple(r) for r in df.select(title_case("s"), slug("s")).collect()]
    assert got == [
        ("Social_Shop", "social_shop"),
        ("B2B_Portal", "b2b_portal"),
        ("Wholesale Desk", "wholesale_desk"),
        (".Archive", ".archive"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "value, trim_first, map_first, no_trim",
    [
        ("Đã hủy", "Cancelled", "Cancelled", "Cancelled"),
        (" Completed ", "Delivered", "Completed", " Completed "),
        (" Delivered ", "Delivered", "Delivered", " Delivered "),
        ("completed", "completed", "completed", "completed"),
        (" ", None, "", " "),
        ("", None, None, None),
        (None, None, None, None),
    ],
)
def test_status_under_three_trimming_orders(spark, value, trim_first, map_first, no_trim):
    df = spark.createDataFrame([(value,)], "s string")
    got = df.select(
        normalize_status("s", "trim_first"), normalize_status("s", "map_first"), normalize_status("s", "no_trim")
    ).first()
    assert tuple(got) == (trim_first, map_first, no_trim)


def test_rate_rounds_half_away_from_zero_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (0, 0), (5, 5)], "n long, d long")
    assert [r[0] for r in df.select(rate("n", "d")).collect()] == [6.3, 33.3, None, 100.0]


def test_serial_dates(spark):
    df = spark.createDataFrame([(45000.5,), (1.0,), (45000.000000001,)], "s double")
    got = df.select(serial_to_timestamp("s"), serial_to_text("s")).collect()
    assert got[0][0] == dt.datetime(2023, 3, 15, 12, 0)
    assert got[1][1] == "1899-12-31 00:00:00"
    assert got[2][0] == dt.datetime(2023, 3, 15, 0, 0)


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    fits = format_fits("t")
    agg = df.agg(*[F.bool_or(f).alias(f"f{i}") for i, f in enumerate(fits)])
    idx = agg.select(chosen_format([F.col(f"f{i}") for i in range(len(fits))]).alias("i")).first().i
    parsed = df.select(parse_with_format("t", F.lit(idx))).collect()
    name = spark.range(1).select(format_name(F.lit(idx))).first()[0]
    return name, [r[0] for r in parsed]


def test_one_format_per_file_first_fit_wins(spark):
    # Month-first dates with four-digit years fit the day-first candidate first, so
    # the whole file is read day-first and rows whose day is above 12 become null.
    name, dates = _parse(spark, ["01-02-2024", "12-25-2024", "n/a"])
    assert name == "dd-MM-yyyy"
    assert dates == [dt.datetime(2024, 2, 1), None, None]


def test_two_digit_years_pivot_at_68(spark):
    name, dates = _parse(spark, ["1/2/68", "01/02/69", "2/30/20"])
    assert name == "MM/dd/yy"
    assert dates == [dt.datetime(2068, 1, 2), dt.datetime(1969, 1, 2), None]


def test_fallback_reads_iso_timestamps_only(spark):
    name, dates = _parse(spark, ["2024-03-05T10:30:00", "2024-03-05 10:30", "45304", "2024-02-30T00:00"])
    assert name == "fallback"
    assert dates == [dt.datetime(2024, 3, 5, 10, 30), dt.datetime(2024, 3, 5, 10, 30), None, None]


def test_one_replacement_reads_all_text_formats(spark, capsys):
    # With one replacement for each format the generated code is too large to be compiled.
    rows = spark.range(1).select(F.col("id").cast("string").alias("text"), F.col("id").cast("int").alias("format"))
    rows.select(dates.parse_with_format("text", "format").alias("date")).explain()
    assert capsys.readouterr().out.count("regexp_replace(") == 1
