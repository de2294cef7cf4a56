"""Analyses over small sales tables made up for the tests."""

import datetime as dt

import pytest

from housefeed.plans import analytics

SALES = ("TransactionId string, Price int, DateOfTransaction date, Postcode string, PAON string, SAON string, "
         "District string, County string")


def sale(number, price, month, paon, county="SHIRE", postcode="AB1 2CD"):
    return (f"T{number}", price, dt.date(2020, month, 1), postcode, paon, None, "D", county)


def test_unlinked_months_have_their_own_base(spark):
    rows = [sale(1, 100, 1, "1"), sale(2, 200, 3, "1"), sale(3, 100, 2, "2"), sale(4, 50, 4, "2"), sale(5, 80, 5, "3")]
    got = {r.month.month: (r.base_month.month, round(r["index"], 6), r.pairs)
           for r in analytics.repeat_sales_index(spark.createDataFrame(rows, SALES)).collect()}
    assert got == {1: (1, 100.0, 0), 3: (1, 200.0, 1), 2: (2, 100.0, 0), 4: (2, 50.0, 1)}


def test_quantiles_and_distinct_postcodes(spark):
    rows = [sale(i, 10 * i, 1, "1", postcode=f"AB{i % 3}") for i in range(1, 8)]
    table = spark.createDataFrame(rows, SALES)
    assert [tuple(r) for r in analytics.price_quantiles_by_district(table).collect()] == [("D", 2020, 7, 40.0)]
    found = analytics.approx_distinct_postcodes(table).first()
    assert found.sales == 7 and found.postcodes == pytest.approx(3)
