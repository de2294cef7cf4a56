"""Gold dimensions rebuilt from whole silver tables.

Each dimension is the distinct attribute tuples that pass its not-NULL
guard, numbered 1..N in attribute order by :func:`dense_keys` (range
partitioned, never one task), and fitted to its declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housefeed.functions.parsing import flag_to_boolean
from housefeed.operators.keys import dense_keys, extend_keys
from housefeed.operators.schema import fit_columns

DIM_REGION_COLUMNS = [("RegionId", "bigint"), ("RegionName", "string"), ("AREACODE", "string")]
LOCATION_ATTRS = ["Postcode", "PAON", "SAON", "District", "TownCity", "County"]
DIM_LOCATION_COLUMNS = [("LocationId", "bigint")] + [(a, "string") for a in LOCATION_ATTRS]
PROPERTY_TYPE_ATTRS = ["PropertyCategory", "IsNew", "Duration"]
DIM_PROPERTY_TYPE_COLUMNS = [("PropertyTypeId", "bigint"), ("PropertyCategory", "string"),
                             ("IsNew", "boolean"), ("Duration", "string")]

DECLARED_COLUMNS = {
    "dim_region": DIM_REGION_COLUMNS,
    "dim_location": DIM_LOCATION_COLUMNS,
    "dim_property_type": DIM_PROPERTY_TYPE_COLUMNS,
}


def declared_schema(name: str) -> T.StructType:
    """The declared columns of a dimension as a schema."""
    return T.StructType.fromDDL(", ".join(f"{column} {type_name}" for column, type_name in DECLARED_COLUMNS[name]))


def all_present(*columns: str):
    """AND of ``IS NOT NULL`` over the columns (NaN is not treated as missing)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def dim_region(silver_price_index: DataFrame) -> DataFrame:
    """Distinct (RegionName, AreaCode) pairs, both present, keyed by ``RegionId``."""
    pairs = silver_price_index.where(all_present("RegionName", "AreaCode")).select(
        "RegionName", F.col("AreaCode").alias("AREACODE"))
    return fit_columns(dense_keys(pairs, ["RegionName", "AREACODE"], "RegionId"), DIM_REGION_COLUMNS)


def location_tuples(silver_transactions: DataFrame) -> DataFrame:
    """Six-part addresses of sales with Postcode and TownCity present."""
    return silver_transactions.where(all_present("Postcode", "TownCity")).select(*LOCATION_ATTRS)


def dim_location(silver_transactions: DataFrame) -> DataFrame:
    """Distinct addresses keyed by ``LocationId``; Street and Locality are not attributes."""
    return fit_columns(dense_keys(location_tuples(silver_transactions), LOCATION_ATTRS, "LocationId"),
                       DIM_LOCATION_COLUMNS)


def dim_location_extended(existing: DataFrame, silver_transactions: DataFrame) -> DataFrame:
    """Add new addresses to an existing location dimension, keeping its keys."""
    return fit_columns(extend_keys(existing, location_tuples(silver_transactions), LOCATION_ATTRS,
                                   "LocationId"), DIM_LOCATION_COLUMNS)


def property_types(silver_transactions: DataFrame) -> DataFrame:
    """(PropertyCategory, IsNew, Duration) per sale, the flag read as a boolean."""
    return silver_transactions.select(
        F.col("PropertyType").alias("PropertyCategory"), flag_to_boolean("OldNew").alias("IsNew"), "Duration")


def dim_property_type(silver_transactions: DataFrame) -> DataFrame:
    """Distinct combinations with all three present, keyed by ``PropertyTypeId``.

    The flag is cast before the filter and the distinct, so spellings of one
    value merge and unknown flags drop out.
    """
    tuples = property_types(silver_transactions).where(all_present(*PROPERTY_TYPE_ATTRS))
    return fit_columns(dense_keys(tuples, PROPERTY_TYPE_ATTRS, "PropertyTypeId"), DIM_PROPERTY_TYPE_COLUMNS)
