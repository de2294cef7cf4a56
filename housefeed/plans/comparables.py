"""The latest sales of similar properties nearby, to judge a price by.

Sales are never paired with each other.  Of each day's sales in a place, only
the few that can be among the latest for anyone are kept; Spark prunes the rest
before the shuffle.  What is left of a place has at most a few rows per calendar
day, however many sales there are, and one pass over its days gives the
candidates that stand before each of them.  A sale then takes its own from the
candidates of its day, leaving out those of the same property.

A few candidates more than wanted are enough: as many as one property holds of
them.  That is one in most places, and never more than the wanted number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housefeed.plans.market import one_spelling

PLACE = ["PropertyType", "area"]
CANDIDATES = "array<struct<id: string, day: date, price: int, property: string>>"


def _located(current_sales: DataFrame) -> DataFrame:
    """The usable sales with their area and property, spelled alike."""
    sales = current_sales.where("DateOfTransaction IS NOT NULL AND PropertyType IS NOT NULL AND Price > 0").select(
        "PropertyType", one_spelling("Postcode", "").alias("postcode"), one_spelling("PAON").alias("paon"),
        F.coalesce(one_spelling("SAON"), F.lit("")).alias("saon"), F.col("TransactionId").alias("id"),
        F.col("DateOfTransaction").alias("day"), F.col("Price").alias("price"))
    return sales.where("length(postcode) >= 4 AND paon IS NOT NULL").select(
        "PropertyType", F.expr("left(postcode, length(postcode) - 3)").alias("area"), "id", "day", "price",
        F.concat_ws("\n", "postcode", "paon", "saon").alias("property"))


def latest_candidates(newest_first: Iterable[tuple[int, str]], most: int) -> list[tuple[int, str]]:
    """So many of the first ``(row, property)`` that ``most`` are left whichever one property is taken out.

    Those beyond ``most`` of one property are left out.
    """
    kept, of_property, largest = [], {}, 0
    for sale in newest_first:
        times = of_property.get(sale[1], 0)
        if times < most:
            of_property[sale[1]] = times + 1
            largest = max(largest, times + 1)
            kept.append(sale)
            if len(kept) - largest == most:
                break
    return kept


def _scan_days(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """One row per day of a place, with the candidates from the days before it.

    The sales come sorted by place, day and ``nth``.  Candidates are row numbers until a batch is done, so only
    Arrow copies their fields.  ``carried`` has the rows that later batches still need.
    """
    fields = ["id", "day", "price", "property"]
    place, day, today, held, carried = None, None, [], [], None
    for batch in batches:
        sales = pa.Table.from_batches([batch]).select([*PLACE, *fields])
        known = 0 if carried is None else carried.num_rows
        if known:
            sales = pa.concat_tables([carried, sales])
        sales = sales.combine_chunks()
        columns = [sales[c].slice(known) for c in [*PLACE, "property"]]
        days = sales["day"].slice(known).cast(pa.int32())
        firsts, ends, chosen = [], [0], []
        for row, (kind, area, of_property, of_day) in enumerate(zip(*(c.to_pylist() for c in [*columns, days])), known):
            if (kind, area) != place:
                place, day, today, held = (kind, area), None, [], []
            if of_day != day:
                held, today, day = latest_candidates(chain(today, held), most), [], of_day
                firsts.append(row)
                chosen += [sale for sale, _ in held]
                ends.append(len(chosen))
            today.append((row, of_property))
        # A day's row comes with its first sale, when all days before it are complete.
        others = sales.take(pa.array(chosen, pa.int64()))
        earlier = pa.StructArray.from_arrays([others[c].combine_chunks() for c in fields], fields)
        found = sales.take(pa.array(firsts, pa.int64())).select([*PLACE, "day"]).append_column(
            "earlier", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), earlier))
        yield from found.combine_chunks().to_batches()
        carried = sales.take(pa.array([row for row, _ in chain(today, held)], pa.int64()))
        renumbered = list(enumerate(of_property for _, of_property in chain(today, held)))
        today, held = renumbered[:len(today)], renumbered[len(today):]


def _earlier_candidates(sales: DataFrame, most: int) -> DataFrame:
    """``PropertyType, area, day, earlier``: per day with sales, the candidates from the days before it."""
    newest = F.desc_nulls_last("id")
    of_property = F.row_number().over(Window.partitionBy(*PLACE, "day", "property").orderBy(newest))
    of_day = F.row_number().over(Window.partitionBy(*PLACE, "day").orderBy(newest))
    daily = sales.withColumn("nth", of_property).where(F.col("nth") <= most).withColumn("nth", of_day).where(
        F.col("nth") <= 2 * most)
    # With a number given, Spark doesn't put the few bytes of these rows into fewer tasks than there are cores.
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.repartition(tasks, *PLACE).sortWithinPartitions(*PLACE, "day", "nth").mapInArrow(
        lambda batches: _scan_days(batches, most), f"PropertyType string, area string, day date, earlier {CANDIDATES}")


def comparable_sales(current_sales: DataFrame, most: int = 5) -> DataFrame:
    """Per sale, its ``most`` latest earlier sales of other properties of the same type and postcode area.

    The area is the postcode without its last three characters.  Case, white space and Unicode form of an address
    don't matter.  ``rank`` counts from the latest; of one day's sales the higher id comes first.  Sales without
    date, type, price, house or postcode neither have comparables nor are any.
    """
    sales = _located(current_sales).checkpoint()  # read twice below
    others = F.filter("earlier", lambda sale: sale["property"] != F.col("property"))
    return sales.join(_earlier_candidates(sales, most), [*PLACE, "day"]).select(
        F.col("id").alias("TransactionId"), F.posexplode(F.slice(others, 1, most)).alias("place", "other")).select(
        "TransactionId", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("comparable_id"),
        F.col("other.day").alias("comparable_date"), F.col("other.price").alias("comparable_price"))
