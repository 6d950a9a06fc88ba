"""Value-level cleaning rules on small hand-made rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import (
    clean_code,
    coerce_integer,
    coerce_numeric,
    date_key,
    datetime_key,
    default_blank_code,
    line_amount,
    map_categories,
    parse_decimal_comma,
    parse_timestamp,
    repair_characters,
)
from starloom.plans.flights import GENDER_CODES, UNKNOWN_GENDER


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_clean_code_trims_unicode_space_and_nulls_tokens(spark):
    values = [" gua\t", " none ", "nan", "  ", " web ", "NULL", None, "Air Fr"]
    assert _one_column(spark, values, clean_code("v")) == ["GUA", None, None, None, "WEB", None, None, "AIR FR"]


def test_every_unicode_space_is_trimmed_and_no_other_character(spark):
    codes = spark.range(1, 0xD800).select("id", F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE").alias("c"))
    edges = codes.select("id", F.col("c").rlike(r"(?U)^\s$").alias("space"), clean_code(F.concat("c", F.lit("x y"), "c")).alias("trimmed"))
    assert edges.where("space <> (trimmed = 'X Y')").count() == 0
    assert edges.where("space").count() == 25


def test_gender_mapping(spark):
    values = ["masculino", "Female", "no_binario", "no binario", None, " m ", "NULL", "nb", "otro"]
    expr = map_categories(clean_code("v"), GENDER_CODES, UNKNOWN_GENDER)
    assert _one_column(spark, values, expr) == ["M", "F", "X", "U", "U", "M", "U", "X", "U"]


def test_timestamps_day_first_then_month_first(spark):
    values = ["03/04/2025 13:05", "03-04-2025 01:05 PM", "31/02/2025 13:05", "1/2/2023 7:45", "TBD", "", None]
    got = _one_column(spark, values, parse_timestamp("v"))
    assert got == [
        dt.datetime(2025, 4, 3, 13, 5), dt.datetime(2025, 3, 4, 13, 5), None, dt.datetime(2023, 2, 1, 7, 45),
        None, None, None,
    ]


def test_timestamps_are_only_parsed_by_formats_whose_separators_they_hold(spark):
    values = ["3.4.2025 13h05", "2025-04-03 13:05", "13:05 03/04/2025", "03-04-2025 01:05 PM"]
    assert _one_column(spark, values, parse_timestamp("v", ["d.M.yyyy H'h'mm", "yyyy-M-d H:mm", "H:mm[ d/M/yyyy]"])) == [
        dt.datetime(2025, 4, 3, 13, 5), dt.datetime(2025, 4, 3, 13, 5), dt.datetime(2025, 4, 3, 13, 5), None,
    ]


def test_decimal_comma_and_numbers(spark):
    assert _one_column(spark, ["77,60", "77.60", "1.234,56", None], parse_decimal_comma("v")) == [
        Decimal("77.60"), Decimal("77.60"), None, None,
    ]
    assert _one_column(spark, ["77,60", "abc", "NaN", "N/A", "12.5"], coerce_numeric("v")) == [
        None, None, None, None, Decimal("12.50"),
    ]


def test_whole_numbers_only(spark):
    assert _one_column(spark, ["34", "34.0", "34.5", "NA", "", None, "n/a"], coerce_integer("v")) == [
        34, 34, None, None, None, None, None,
    ]


def test_retail_repairs(spark):
    dates = ["03/08/Z018", "Z3/08/2018", "06/1Z/2020", "3/8/2018"]
    expr = date_key(F.try_to_date(repair_characters("v", "Z", "2"), "d/M/yyyy"))
    assert _one_column(spark, dates, expr) == [20180803, 20180823, 20201206, 20180803]
    assert _one_column(spark, [None, "", " ", "P0007"], default_blank_code("v", "P0000")) == ["P0000", "P0000", " ", "P0007"]


def test_line_amount_uses_absolute_values(spark):
    df = spark.createDataFrame([(-75, "-401.05"), (-88, "285.09")], "u int, p string")
    got = [r[0] for r in df.select(line_amount("u", F.col("p").cast("decimal(10,2)"))).collect()]
    assert got == [Decimal("30078.75"), Decimal("25087.92")]


def test_datetime_key_is_ordered_and_distinct(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 2, 3, 4, 5),), (dt.datetime(2023, 1, 2, 3, 4, 6),)], "t timestamp_ntz")
    keys = [r[0] for r in df.select(datetime_key("t")).collect()]
    assert keys == [20230102030405, 20230102030406]
