import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from housefeed.functions import parsing
from housefeed.functions.names import clean_name, clean_name_column, split_header
from housefeed.operators.schema import infer_text_types


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_short_year_dates_pivot_and_junk(spark):
    values = ["31 Jan 24", "31 Mar 97", "31 MAR 97", "30 Jun 68", "30 Jun 69", "n/a", None, "29 Feb 23",
              "29 Feb 24", "1 Jan 24", "31 Foo 24"]
    assert one_column(spark, values, parsing.parse_date_short_year) == [
        dt.date(2024, 1, 31), dt.date(1997, 3, 31), dt.date(1997, 3, 31), dt.date(2068, 6, 30),
        dt.date(1969, 6, 30), None, None, None, dt.date(2024, 2, 29), None, None]


def test_day_first_dates_are_strict(spark):
    values = ["01/02/2024", "1/3/2024", "2024-03-01", "31/02/2024", None, " 01/02/2024"]
    assert one_column(spark, values, parsing.parse_date_day_first) == [
        dt.date(2024, 2, 1), None, None, None, None, None]


def test_iso_dates_with_optional_time(spark):
    values = ["2024-01-05", "2024-01-06 00:00", "bad", "2023-02-30 00:00", None, "2024-01-06T00:00"]
    assert one_column(spark, values, parsing.parse_date_iso) == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 6), None, None, None, None]


def test_int_cast_truncates_and_rejects_overflow(spark):
    values = ["250000", "250000.00", "-1", "x", None, "2750000000", " 12.7 ", "1e3", "-2147483648.9", ".."]
    assert one_column(spark, values, parsing.to_int32) == [
        250000, 250000, -1, None, None, None, 12, 1000, -2147483648, None]


def test_numbers_reject_junk(spark):
    values = ["200.5", " 3 ", ":", "n/a", "-", "oops", "1,234.5", "-5", "NaN", "Infinity", "1e-2", None]
    assert one_column(spark, values, parsing.parse_number) == [
        200.5, 3.0, None, None, None, None, None, -5.0, None, None, 0.01, None]


def test_numeric_columns_read_as_their_text_would(spark):
    for kind, values in (("double", [0.1, -0.0, 1e300, float("inf"), float("-inf"), float("nan"), None]),
                         ("bigint", [9007199254740993, -(2**63), 0, None]), ("int", [7, None])):
        df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
        read = df.select(parsing.as_number(df, "v").alias("number"), parsing.parse_number("v").alias("text")).collect()
        assert [r.number for r in read] == [r.text for r in read]


def test_inferred_types_are_the_narrowest_that_fit(spark):
    columns = {"int": [" 12 ", "-3", None], "bigint": ["3000000000", "1", "+2"], "double": ["1e3", "2.", "99999999999999999999"],
               "string": ["1", "NaN", "0x1"], "none": [None, None, None]}
    df = spark.createDataFrame(list(zip(*columns.values(), strict=True)), ", ".join(f"`{c}` string" for c in columns))
    assert infer_text_types(df, list(columns)) == {c: "string" if c == "none" else c for c in columns}


def test_braces_trim_and_flags(spark):
    assert one_column(spark, ["{T-1}", "T-1", "{{a}}", None], parsing.strip_braces) == ["T-1", "T-1", "a", None]
    assert one_column(spark, [" AB1 2CD ", " ", "\tX ", None], parsing.strip_spaces) == ["AB1 2CD", "", "\tX", None]
    assert one_column(spark, ["Y", "y", "N", "n", "Q", None], parsing.flag_to_boolean) == [
        True, True, False, False, None, None]


def test_date_attributes_use_day_first_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 1),)], "d date")
    row = df.select(parsing.date_key("d"), parsing.month_name("d")).first()
    assert tuple(row) == ("01042024", "Apr")


def test_utc_date_ignores_the_session_time_zone(spark):
    seconds = [-1, 0, 86_399, 1_782_777_600]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        rows = spark.createDataFrame([(s,) for s in seconds], "s long").select(
            parsing.utc_date(F.timestamp_seconds("s")).cast("string").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.d for r in rows] == ["1969-12-31", "1970-01-01", "1970-01-01", "2026-06-30"]


def test_clean_names():
    title = ("Monthly number of total sterling approvals for house purchase to individuals seasonally "
             "adjusted              [a]             LPMVTVX ")
    assert clean_name(title) == ("Monthly_number_of_total_sterling_approvals_for_house_purchase_to_individuals_"
                                 "seasonally_adjusted_______________a______________LPMVTVX")
    assert clean_name("1m%Change") == "1m_Change"
    assert clean_name(" Date") == "Date"
    assert split_header('a,"b, c",d') == ["a", "b, c", "d"]


@settings(max_examples=60, deadline=None)
@given(st.text(max_size=30))
def test_cleaning_is_idempotent(raw):
    assert clean_name(clean_name(raw)) == clean_name(raw)


def test_spark_cleaning_matches_python(spark):
    raws = ["1m%Change", " Date", "Note ", "a b", "Ÿ-x", "already_clean"]
    got = one_column(spark, raws, clean_name_column)
    assert got == [clean_name(r) for r in raws]
