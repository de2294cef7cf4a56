"""Streaming gold: the date dimension from both silver date streams.

The price-index side carries a one-day watermark on its dates: after each
delivered file the watermark is the latest date seen minus one day, and later
rows dated at or before it are dropped as late.  Spark moves a stream's own
watermark once per micro-batch, whatever deliveries that holds, so the writer
here judges each delivery by the dates of those before it and needs no
micro-batch per file.  A second stream adds the kept dates and those of the
approvals to the dimension, each date once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housefeed.feeds import DELIVERED_AT, INGEST_FILE
from housefeed.functions.parsing import date_key, month_name
from housefeed.sources.line_store import broadcast_files
from housefeed.sources.tables import TablePart
from housefeed.streaming.silver import without_known_keys

DATE_ONLY = T.StructType([T.StructField("Date", T.DateType())])
DELIVERED_DATES = T.StructType([T.StructField("Date", T.DateType()), T.StructField(INGEST_FILE, T.StringType()),
                                T.StructField(DELIVERED_AT, T.TimestampType())])
DIM_DATE_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()), T.StructField("DateKey", T.StringType()),
    T.StructField("YEAR", T.IntegerType()), T.StructField("MONTH", T.IntegerType()),
    T.StructField("MONTHNAME", T.StringType()), T.StructField("DAY", T.IntegerType()),
])


def date_attributes(dates: DataFrame, column: str = "Date") -> DataFrame:
    """Date key (``ddMMyyyy``) and calendar parts of each date."""
    d = F.col(column)
    return dates.select(
        d.cast("date").alias("Date"), date_key(d).alias("DateKey"), F.year(d).alias("YEAR"),
        F.month(d).alias("MONTH"), month_name(d).alias("MONTHNAME"), F.dayofmonth(d).alias("DAY"))


def dates_in_time(delivered: DataFrame, seen: DataFrame | None = None, delay_days: int | None = 1) -> DataFrame:
    """Distinct non-NULL dates that were not late when their file was delivered.

    ``delivered`` has ``Date``, source file and delivery time.  A date is late if it is at or before the
    latest date of all earlier files, those of ``seen`` included, minus ``delay_days``.  None keeps every date.
    """
    dates = delivered.where("Date IS NOT NULL").select("Date", INGEST_FILE, DELIVERED_AT).distinct()
    if delay_days is None:
        return dates.select("Date").distinct()
    # One row per delivered file, so a single task can hold them in order.
    files = dates.groupBy(DELIVERED_AT, INGEST_FILE).agg(F.max("Date").alias("latest"))
    earlier = Window.orderBy(DELIVERED_AT, INGEST_FILE).rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("latest").over(earlier)
    if seen is not None:
        before = F.greatest(before, F.lit(seen.agg(F.max("Date")).first()[0]).cast("date"))
    cutoffs = files.select(F.col(INGEST_FILE).alias("_file"), F.date_sub(before, delay_days).alias("_cutoff"))
    judged = dates.join(broadcast_files(cutoffs), F.col(INGEST_FILE) == F.col("_file"))
    return judged.where("_cutoff IS NULL OR Date > _cutoff").select("Date").distinct()


@dataclass(frozen=True)
class KeptDatesWriter:
    """``foreachBatch`` function that stores the dates of new deliveries that were not late."""

    target: TablePart
    delay_days: int | None = 1

    def __call__(self, delivered: DataFrame, batch_id: int) -> None:
        stored = self.target.stored_before(delivered.sparkSession, batch_id)
        kept = dates_in_time(delivered, stored, self.delay_days)
        self.target.write((kept if stored is None else without_known_keys(kept, stored, ["Date"])).coalesce(1), batch_id)


@dataclass(frozen=True)
class NewDatesWriter:
    """``foreachBatch`` function that stores, with its attributes, each date that the table doesn't hold yet."""

    target: TablePart

    def __call__(self, dates: DataFrame, batch_id: int) -> None:
        fresh = dates.where("Date IS NOT NULL").select("Date").distinct()
        stored = self.target.stored_before(dates.sparkSession, batch_id)
        if stored is not None:
            fresh = without_known_keys(fresh, stored, ["Date"])
        self.target.write(date_attributes(fresh).coalesce(1), batch_id)
