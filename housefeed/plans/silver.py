"""Silver table definitions: typed, cleaned and (where keyed) deduplicated feeds.

Each function maps bronze rows to silver rows.  Where rows are keyed, the
earliest delivered file that carries a key wins, by the delivery time that
bronze keeps with each row.  Rules are not applied here: they count, they
never filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housefeed.feeds import (APPROVALS_RENAMED, APPROVALS_SERIES, DELIVERED_AT, INGEST_FILE, LINE_PLACE,
                             PRICE_INDEX_FILLED, PRICE_INDEX_MEASURES, SALE_FIELDS, SALE_TRIMMED,
                             SILVER_SOURCE_FILE, SILVER_TIMESTAMP)
from housefeed.functions.names import rename_required
from housefeed.functions.parsing import (as_number, parse_date_day_first, parse_date_iso, parse_date_short_year,
                                         strip_braces, strip_spaces, to_int32)
from housefeed.operators.dedup import keep_first

DATE_TEXT = "_date_text"
SILVER_LINEAGE_FIELDS = [T.StructField(SILVER_TIMESTAMP, T.TimestampType()),
                         T.StructField(SILVER_SOURCE_FILE, T.StringType())]

APPROVALS_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()), T.StructField(APPROVALS_RENAMED, T.IntegerType()),
    T.StructField(INGEST_FILE, T.StringType()), *SILVER_LINEAGE_FIELDS])

TRANSACTIONS_SCHEMA = T.StructType(
    [T.StructField("TransactionId", T.StringType()), T.StructField("Price", T.IntegerType()),
     T.StructField("DateOfTransaction", T.DateType())]
    + [T.StructField(n, T.StringType()) for n in SALE_FIELDS[3:]]
    + [T.StructField(INGEST_FILE, T.StringType()), *SILVER_LINEAGE_FIELDS])


def with_silver_lineage(df: DataFrame) -> DataFrame:
    """Add the silver load time and a copy of the source file path."""
    return df.withColumns({SILVER_TIMESTAMP: F.current_timestamp(), SILVER_SOURCE_FILE: F.col(INGEST_FILE)})


def first_delivered(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, from the earliest delivered file; any row where delivery times are not kept."""
    order = [DELIVERED_AT, INGEST_FILE] if DELIVERED_AT in df.columns else []
    return keep_first(df, keys, order)


def approvals(bronze: DataFrame) -> DataFrame:
    """Parse dates (two-digit years 69-99 are 1900s), rename and cast the series to int.

    No deduplication: repeated and revised months all stay.
    """
    renamed = rename_required(bronze, {APPROVALS_SERIES: APPROVALS_RENAMED})
    typed = renamed.select(
        parse_date_short_year(F.col("Date").cast("string")).alias("Date"),
        to_int32(F.col(APPROVALS_RENAMED)).alias(APPROVALS_RENAMED),
        F.col(INGEST_FILE))
    return with_silver_lineage(typed)


def price_index_schema(bronze_schema: T.StructType) -> T.StructType:
    """Silver price-index schema: the bronze columns retyped, then silver lineage."""
    fields = []
    for f in bronze_schema.fields:
        if f.name == "Date":
            fields.append(T.StructField("Date", T.DateType()))
        elif f.name in PRICE_INDEX_MEASURES:
            fields.append(T.StructField(f.name, T.DoubleType()))
        else:
            fields.append(f)
    return T.StructType(fields + SILVER_LINEAGE_FIELDS)


def price_index(bronze: DataFrame) -> DataFrame:
    """Deduplicate on raw (Date, RegionName), then type, zero-fill and add lineage.

    The text of ``Date`` stays beside the parsed date, as the key of later deliveries.

    Deduplication runs before parsing, on the text as delivered: NULL keys
    are equal, case and spaces matter, and two bad spellings of a date both
    survive (as NULL dates).  The first delivery of a key wins, so later
    revisions do not replace it.
    """
    deduped = first_delivered(bronze, ["Date", "RegionName"]).withColumn(DATE_TEXT, F.col("Date").cast("string"))
    measures = [m for m in PRICE_INDEX_MEASURES if m in deduped.columns]
    typed = deduped.withColumns({
        "Date": parse_date_day_first(F.col(DATE_TEXT)),
        **{m: as_number(deduped, m) for m in measures},
    })
    filled = typed.withColumns({
        m: F.coalesce(F.nanvl(F.col(f"`{m}`"), F.lit(0.0)), F.lit(0.0))
        for m in PRICE_INDEX_FILLED if m in typed.columns
    })
    return with_silver_lineage(filled)


def transactions_named(bronze: DataFrame) -> DataFrame:
    """Keep the first sixteen fields plus ``_ingest_file`` and name them by position.

    The delivery columns stay where bronze gives them.
    """
    kept = [INGEST_FILE, *[c for c in (DELIVERED_AT, LINE_PLACE) if c in bronze.columns]]
    fields = [F.col(f"`{c}`").alias(name) for c, name in zip(bronze.columns, SALE_FIELDS, strict=False)]
    return bronze.select(*fields, *kept)


def transactions_cleaned(named: DataFrame) -> DataFrame:
    """Strip braces from ids, type price and date, trim the ten text columns."""
    return named.withColumns({
        "TransactionId": strip_braces("TransactionId"),
        "Price": to_int32("Price"),
        "DateOfTransaction": parse_date_iso("DateOfTransaction"),
        **{c: strip_spaces(c) for c in SALE_TRIMMED},
    })


def transactions(bronze: DataFrame) -> DataFrame:
    """Name, clean and deduplicate sales by cleaned transaction id; first delivery wins."""
    return with_silver_lineage(first_delivered(transactions_cleaned(transactions_named(bronze)), ["TransactionId"]))
