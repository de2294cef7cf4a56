import datetime as dt
import math
import random
import statistics

from housefeed.plans import nowcast, valuation


def months_apart(a, b):
    return (b.year - a.year) * 12 + b.month - a.month


def test_nowcast_matches_a_run_off_triangle_by_hand(spark):
    """Made-up sales, each delivered up to six months late; one month has none."""
    rng = random.Random(3)
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 4, 6, 7, 8)]
    last = dt.date(2024, 8, 1)
    sales = []
    for month in months:
        for _ in range(rng.randint(20, 60)):
            age = min(int(rng.expovariate(0.7)), 6)
            number = month.month + age
            if number <= last.month:
                sales.append((month.replace(day=rng.randint(1, 28)), f"f{number}"))
    sales += [(dt.date(2023, 12, 5), "f8"), (dt.date(2024, 8, 9), "f7"), (None, "f7"), (dt.date(2024, 9, 2), "f8")]
    files = [(f"f{m}", dt.datetime(2024, m, 20)) for m in range(1, 9)]
    arrived = {name: at.date().replace(day=1) for name, at in files}

    counted = [(d.replace(day=1), max(0, months_apart(d, arrived[f]))) for d, f in sales
               if d and dt.date(2024, 1, 1) <= d < dt.date(2024, 9, 1)]
    total = {(m, a): sum(1 for month, age in counted if month == m and age <= a) for m in months for a in range(8)}
    expected = []
    for month in months:
        observed = months_apart(month, last)
        value = total[month, observed]
        for age in range(observed, 7):
            older = [m for m in months if months_apart(m, last) > age]
            below = sum(total[m, age] for m in older)
            value *= sum(total[m, age + 1] for m in older) / below if below else 1
        expected.append((month, total[month, observed], round(value, 9)))

    got = nowcast.sales_nowcast(spark.createDataFrame(sales, "DateOfTransaction date, _ingest_file string"),
                                spark.createDataFrame(files, "path string, modified_at timestamp"), "2024-01-01")
    assert sorted((r.month, r.registered, round(r.expected, 9)) for r in got.collect()) == expected


SALE = "TransactionId string, Price int, DateOfTransaction date, Postcode string, PropertyType string, " \
       "PAON string, SAON string, District string, County string"


def made_up_sales(rng, day, count):
    rows = []
    for _ in range(count):
        house = rng.randrange(60)
        street = house % 12
        price = 200_000 * math.exp(0.5 * (street % 4) + 0.3 * (house % 5) + rng.gauss(0, 0.05))
        rows.append((f"{day.year}-{len(rows)}", int(price), day, f"AB{street % 4} {street % 10}CD", "D", str(house), None,
                     f"D{street % 4}", "C"))
    return rows


def test_valuation_beats_one_constant_and_ignores_later_prices(spark):
    rng = random.Random(5)
    past = made_up_sales(rng, dt.date(2024, 3, 1), 400)
    later = made_up_sales(rng, dt.date(2025, 3, 1), 50)
    odd = [("new", 10, dt.date(2025, 1, 1), "ZZ9 9ZZ", "T", "1", "2", "Nowhere", "Nowhere"),
           ("bare", 10, dt.date(2025, 1, 1), None, None, None, None, None, None),
           ("unpriced", 0, dt.date(2025, 1, 1), None, None, None, None, None, None), ("undated", 5, None, *[None] * 6)]

    def predicted(rows):
        values = valuation.valued_from(spark.createDataFrame(past + rows, SALE), "2025-01-01").collect()
        return {r.TransactionId: r.predicted for r in values}

    values = predicted(later + odd)
    assert set(values) == {r[0] for r in later} | {"new", "bare"}
    assert all(math.isfinite(v) and v > 0 for v in values.values())
    constant = statistics.median(r[1] for r in past)
    error = statistics.median(abs(math.log(values[r[0]] / r[1])) for r in later)
    assert error < 0.5 * statistics.median(abs(math.log(constant / r[1])) for r in later)
    dearer = predicted([(i, price * 3, *rest) for i, price, *rest in later + odd[:2]])
    assert {k: round(v, 4) for k, v in dearer.items()} == {k: round(v, 4) for k, v in values.items()}


def test_sales_are_not_shuffled_by_the_few_property_types(spark):
    """Made-up sales of two types."""
    sales = spark.createDataFrame(
        [(f"t{i}", 100_000 + i, dt.date(2024, 1 + i % 3, 1), "AB1 2CD", "DF"[i % 2], str(i), None, "Dist", "Shire")
         for i in range(12)], SALE)
    types = valuation.learn_prices(sales).effects["type"]
    plan = sales.join(types, "PropertyType", "left")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
