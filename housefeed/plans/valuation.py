"""Valuing properties from past sales.

The logarithm of a price is explained step by step: by the month of the sale,
the type of property, then ever smaller places, down to the property itself.
Each step takes the mean of what the steps before left unexplained, per group
and drawn towards zero where a group has few sales.  A property never seen
before is so valued by its postcode, one in a new postcode by its district, and
so on; a missing attribute adds nothing.  Every step is one aggregation and one
join, so the model grows with the sales and no task holds a whole group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups from coarse to fine, each with the number of sales that the pull towards zero counts for.
STEPS = {
    "type": (["PropertyType"], 5.0),
    "county": (["County"], 5.0),
    "district": (["District"], 5.0),
    "sector": (["Sector"], 3.0),
    "postcode": (["Postcode"], 3.0),
    "property": (["Postcode", "PAON", "SAON"], 0.3),
}
RECENT_MONTHS = 12
BROADCAST_GROUPS = 20_000


@dataclass(frozen=True)
class PriceModel:
    """``months`` has the mean log price per month, ``effects`` one table per step; ``recent`` is for later months."""

    months: DataFrame
    recent: float
    effects: dict[str, DataFrame]


def _described(sales: DataFrame) -> DataFrame:
    """The attributes that steps group by, in one case, and the month of the sale."""
    postcode = F.upper("Postcode")
    return sales.select(
        "TransactionId", "Price", F.trunc("DateOfTransaction", "month").alias("month"), "PropertyType",
        F.upper("County").alias("County"), F.upper("District").alias("District"),
        F.when(postcode != "", postcode).alias("Postcode"),
        F.when(F.length(postcode) > 3, F.expr("left(upper(Postcode), length(Postcode) - 3)")).alias("Sector"),
        F.upper("PAON").alias("PAON"), F.coalesce(F.upper("SAON"), F.lit("")).alias("SAON"))


def _present(keys: list[str]) -> Column:
    present = F.lit(True)
    for key in keys:
        present = present & F.col(key).isNotNull()
    return present


def _joinable(groups: DataFrame) -> DataFrame:
    """``groups`` marked for broadcast if few: shuffled by such a key, the sales of a large group would meet in one task."""
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def usable(sales: DataFrame) -> DataFrame:
    """The sales with a date and a price above 0."""
    return sales.where("DateOfTransaction IS NOT NULL AND Price > 0")


def learn_prices(sales: DataFrame) -> PriceModel:
    """Fit the model to ``sales``, rows without a date or a price above 0 left out."""
    described = _described(usable(sales)).withColumn("left", F.log("Price")).drop("TransactionId", "Price")
    months = _joinable(described.groupBy("month").agg(
        F.avg("left").alias("level"), F.count(F.lit(1)).alias("sales")).checkpoint())
    latest = months.orderBy(F.desc("month")).limit(RECENT_MONTHS)
    recent = latest.agg(F.sum(F.col("level") * F.col("sales")) / F.sum("sales")).first()[0]
    rows = described.join(months, "month").withColumn("left", F.col("left") - F.col("level")).drop("level", "sales")
    effects = {}
    for name, (keys, pull) in STEPS.items():
        rows = rows.checkpoint()  # read twice below
        effects[name] = _joinable(rows.where(_present(keys)).groupBy(*keys).agg(
            (F.sum("left") / (F.count(F.lit(1)) + pull)).alias("effect")).checkpoint())
        rows = rows.join(effects[name], keys, "left").withColumn(
            "left", F.col("left") - F.coalesce("effect", F.lit(0.0))).drop("effect")
    return PriceModel(months.select("month", "level"), recent or 0.0, effects)


def value_sales(model: PriceModel, sales: DataFrame) -> DataFrame:
    """``TransactionId, Price, predicted`` of every sale; its own price is not used."""
    rows = _described(sales).join(model.months, "month", "left").withColumn(
        "value", F.coalesce("level", F.lit(model.recent))).drop("level")
    for name, (keys, _) in STEPS.items():
        rows = rows.join(model.effects[name], keys, "left").withColumn(
            "value", F.col("value") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    return rows.select("TransactionId", "Price", F.exp("value").alias("predicted"))


def valued_from(sales: DataFrame, day: str) -> DataFrame:
    """Learn from the sales before ``day`` and value those from that day on."""
    known = usable(sales)
    return value_sales(learn_prices(known.where(F.col("DateOfTransaction") < F.lit(day).cast("date"))),
                       known.where(F.col("DateOfTransaction") >= F.lit(day).cast("date")))
