"""How many sales of a recent month there will be once late registrations have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housefeed.feeds import INGEST_FILE
from housefeed.functions.parsing import utc_date
from housefeed.sources.line_store import broadcast_files

SALES_NOWCAST_SQL = """
WITH delivered AS (
  SELECT replace(replace(_c0, '{', ''), '}', '') AS id, p.file_id, f.modified_at,
         date_trunc('month', f.modified_at)::DATE AS arrived, try_cast(left(_c2, 10) AS DATE) AS sold, _c2
  FROM paid_lines p JOIN landing_files f USING (file_id)),
first_delivered AS (
  SELECT id, arg_min(arrived, (modified_at, file_id)) AS arrived,
         arg_min(struct_pack(d := CASE WHEN regexp_full_match(_c2, '\\d{4}-\\d\\d-\\d\\d( \\d\\d:\\d\\d)?') THEN sold END),
                 (modified_at, file_id)).d AS sold
  FROM delivered GROUP BY id),
last_month AS (SELECT date_trunc('month', max(modified_at))::DATE AS t FROM landing_files WHERE feed = 'price_paid'),
aged AS (
  SELECT date_trunc('month', sold)::DATE AS month,
         greatest(0, datediff('month', date_trunc('month', sold)::DATE, arrived)) AS age,
         datediff('month', date_trunc('month', sold)::DATE, t) AS observed
  FROM first_delivered, last_month WHERE sold >= DATE '2024-07-01' AND date_trunc('month', sold) <= t),
months AS (SELECT DISTINCT month, observed FROM aged),
triangle AS (
  SELECT m.month, m.observed, a.age, (SELECT count(*) FROM aged s WHERE s.month = m.month AND s.age <= a.age) AS c
  FROM months m, (SELECT unnest(range(0, (SELECT datediff('month', DATE '2024-07-01', t) + 1 FROM last_month))) AS age) a
  WHERE a.age <= m.observed),
growth AS (
  SELECT x.age, CASE WHEN sum(x.c) = 0 THEN 1 ELSE sum(y.c) / sum(x.c) END AS f
  FROM triangle x JOIN triangle y ON x.month = y.month AND y.age = x.age + 1 GROUP BY x.age)
SELECT month, c AS registered, c * coalesce((SELECT product(f) FROM growth WHERE growth.age >= observed), 1) AS expected
FROM triangle WHERE age = observed
"""


def sales_nowcast(silver_transactions: DataFrame, file_order: DataFrame, first_month: str) -> DataFrame:
    """Registered and expected sales per month, from ``first_month`` to the month of the latest delivery.

    ``file_order`` has ``path, modified_at`` of the delivered sales files.  A sale's age is the number of
    months from its month to that of its delivery.  How much earlier months grew from one age to the next, all
    of them taken together, tells how much each month has still to grow; ``first_month``, the oldest, is taken
    as complete.  After the first aggregation there is one row per month and age.
    """
    delivered = file_order.select(F.col("path").alias(INGEST_FILE),
                                  F.trunc(utc_date("modified_at"), "month").alias("arrived"))
    last = F.lit(delivered.agg(F.max("arrived")).first()[0]).cast("date")
    first = F.lit(first_month).cast("date")

    def months_between(later, earlier):
        return F.round(F.months_between(later, earlier)).cast("int")

    month = F.trunc("DateOfTransaction", "month")
    counts = silver_transactions.where((month >= first) & (month <= last)).join(
        broadcast_files(delivered), INGEST_FILE).groupBy(
        month.alias("month"), F.greatest(months_between(F.col("arrived"), month), F.lit(0)).alias("age")).agg(
        F.count(F.lit(1)).alias("sales"))
    ages = counts.select("month").distinct().select(
        "month", months_between(last, F.col("month")).alias("observed"),
        F.explode(F.sequence(F.lit(0), months_between(last, F.col("month")))).alias("age"))
    by_age = Window.partitionBy("month").orderBy("age")
    triangle = ages.join(counts, ["month", "age"], "left").select(
        "month", "observed", "age", F.sum(F.coalesce("sales", F.lit(0))).over(by_age).alias("registered"))
    steps = triangle.withColumn("next", F.lead("registered").over(by_age)).where("next IS NOT NULL").groupBy("age").agg(
        F.when(F.sum("registered") > 0, F.sum("next") / F.sum("registered")).otherwise(1.0).alias("growth"))
    # One row per age; what is still to come from an age on is the product of the later steps.
    to_come = steps.select(F.col("age").alias("observed"), F.product("growth").over(
        Window.orderBy(F.desc("age"))).alias("growth"))
    return triangle.where("age = observed").join(to_come, "observed", "left").select(
        "month", "registered", (F.col("registered") * F.coalesce("growth", F.lit(1.0))).alias("expected"))
