import datetime as dt
import random
import time

import pyarrow as pa

from housefeed.plans.comparables import PLACE, _scan_days, comparable_sales

SALES = ("TransactionId string, Price int, DateOfTransaction date, PropertyType string, Postcode string, PAON string, "
         "SAON string")


def _by_comparison(sales, most=5):
    """Every sale against every other, for rows whose addresses are spelled alike."""
    usable = [s for s in sales if s[1] and s[1] > 0 and s[2] and s[3] and s[4] and len(s[4]) > 3 and s[5]]
    found = []
    for sale in usable:
        others = [o for o in usable if o[3] == sale[3] and o[4][:-3] == sale[4][:-3] and o[2] < sale[2] and o[4:] != sale[4:]]
        others.sort(key=lambda o: (o[2], o[0] is not None, o[0] or ""), reverse=True)
        found += [(sale[0], i + 1, o[0], o[2], o[1]) for i, o in enumerate(others[:most])]
    return sorted(found, key=repr)


def test_comparables_are_those_of_a_full_comparison(spark):
    """Made-up sales: few properties and days, so that one property often fills a day or many days in a row."""
    rng = random.Random(4)
    sales = [(f"T{i}", rng.choice([100, 200, 0, None]) if i % 9 == 0 else i, dt.date(2020, 1, rng.randint(1, 28)),
              rng.choice("DDDT"), rng.choice(["AB12CD", "AB12CE", "AB19XY", "X2CD"]), rng.choice("1112"), rng.choice([None, "A"]))
             for i in range(400)]
    sales += [(f"S{i}", 5, dt.date(2021, 1 + i // 25, 1 + i % 25), "D", "AB12CD", "1", None) for i in range(60)]
    sales += [(None, 7, dt.date(2020, 1, 9), "D", "AB12CD", "2", None), ("N1", 7, None, "D", "AB12CD", "2", None),
              ("N2", 7, dt.date(2022, 1, 1), None, "AB12CD", "2", None), ("N3", 7, dt.date(2022, 1, 1), "D", None, "2", None),
              ("N4", 7, dt.date(2022, 1, 1), "D", "2CD", "2", None), ("N5", 7, dt.date(2022, 1, 1), "D", "AB12CD", None, None)]
    got = comparable_sales(spark.createDataFrame(sales, SALES)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _by_comparison(sales)


def test_spelling_does_not_make_another_property(spark):
    """Made-up sales of one flat, spelled in four ways, and of its neighbour."""
    day = dt.date(2020, 1, 1)
    flat = [("ab1 2cd", "Café  1", " "), ("AB12CD", "CAFÉ 1", None), (" Ab1  2cD", "café 1 ", "")]
    sales = [(f"T{i}", 10 + i, day + dt.timedelta(i), "F", *address) for i, address in enumerate(flat)]
    sales.append(("T9", 90, day + dt.timedelta(9), "F", "AB1 9ZZ", "2", None))
    got = comparable_sales(spark.createDataFrame(sales, SALES)).collect()
    assert sorted((r.TransactionId, r.rank, r.comparable_id) for r in got) == [("T9", 1, "T2"), ("T9", 2, "T1"), ("T9", 3, "T0")]
    assert comparable_sales(spark.createDataFrame([], SALES)).collect() == []


def test_days_are_scanned_fast_and_across_batches():
    """Made-up sales: 20,000 days with a sale each in 400 places, cut into batches of any length."""
    days = [("D", f"A{place:04}", day) for place in range(400) for day in range(50)]
    sales = pa.table({"PropertyType": [d[0] for d in days], "area": [d[1] for d in days], "id": [f"T{i}" for i in range(len(days))],
                      "day": pa.array([d[2] for d in days], pa.int32()).cast(pa.date32()), "price": [1] * len(days),
                      "property": [f"P{i % 7}" for i in range(len(days))], "nth": [1] * len(days)})
    started = time.process_time()
    got = pa.Table.from_batches(_scan_days(sales.to_batches(max_chunksize=997), 5))
    assert time.process_time() - started < 5
    assert got.select([*PLACE, "day"]).equals(sales.select([*PLACE, "day"]))
    earlier = [[sale["id"] for sale in row] for row in got["earlier"].to_pylist()]
    assert earlier == [[f"T{i - back}" for back in range(1, min(day, 6) + 1)] for i, (_, _, day) in enumerate(days)]
