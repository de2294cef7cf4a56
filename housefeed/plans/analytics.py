"""Analyses of the housing feeds built on the stored silver tables.

Everything here is a batch DataFrame plan.  Grouped results aggregate with
a map-side partial step (a hot district or town is reduced inside each task
before the shuffle); per-group orderings use windows only where each group
is bounded (years, one property's sales); joins to dimensions use the
dimension's full key, null-safe, and rely on adaptive execution to split a
skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housefeed.feeds import INGEST_FILE, PRICE_INDEX_RULES, TRANSACTION_RULES
from housefeed.functions.parsing import date_key, flag_to_boolean
from housefeed.operators.dedup import keep_latest
from housefeed.operators.keys import dense_keys
from housefeed.operators.quality import passes
from housefeed.operators.sequence import with_previous
from housefeed.plans.gold import LOCATION_ATTRS, all_present
from housefeed.sources.line_store import broadcast_files

PROPERTY_KEY = ["Postcode", "PAON", "SAON"]


def _with_file_order(df: DataFrame, file_order: DataFrame) -> DataFrame:
    order = file_order.select(F.col("path").alias(INGEST_FILE), F.col("modified_at").alias("_modified_at"))
    return df.join(broadcast_files(order), INGEST_FILE, "left")


def repeat_sales_pairs(silver_transactions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each sale of a property with its previous sale.

    A property is (Postcode, PAON, SAON), SAON NULL equal to NULL.  Sales
    are ordered by date, then transaction id; consecutive sales form a pair,
    so a property with n sales gives n-1 pairs, never all pairs.  The
    predecessor comes from range partitions of the sorted sales, so one
    property with a large share of all sales is split across tasks.
    ``carry`` names further columns of the second sale to keep.
    """
    sales = silver_transactions.where(
        F.col("Postcode").isNotNull() & (F.col("Postcode") != "") & F.col("PAON").isNotNull()
        & F.col("DateOfTransaction").isNotNull() & F.col("Price").isNotNull()
    ).select(*PROPERTY_KEY, "TransactionId", "DateOfTransaction", "Price", *carry)
    stepped = with_previous(sales, PROPERTY_KEY, ["DateOfTransaction", "TransactionId"],
                            ["TransactionId", "DateOfTransaction", "Price"], prefix="_prev_")
    return stepped.where(F.col("_prev_TransactionId").isNotNull()).select(
        *PROPERTY_KEY, *carry,
        F.col("_prev_TransactionId").alias("first_id"), F.col("TransactionId").alias("second_id"),
        F.col("_prev_DateOfTransaction").alias("first_date"), F.col("DateOfTransaction").alias("second_date"),
        F.col("_prev_Price").alias("first_price"), F.col("Price").alias("second_price"))


def repeat_sales_index(silver_transactions: DataFrame) -> DataFrame:
    """Monthly repeat-sales price index per county (Bailey-Muth-Nourse).

    For each consecutive sale pair of a property with positive prices, the
    log price change is explained by month effects: ``log(p2/p1) = b[t2] -
    b[t1]``.  The least-squares normal equations are sums over pairs, so
    Spark aggregates them per (county, month, month) with partial
    aggregation; only the small per-county systems (months x months) are
    solved, one county per task.  Only months that a chain of pairs links can
    be compared, so each linked group of months has its own base: its first
    month, where the index ``100 * exp(b[t])`` is 100.  Returns ``County,
    month, base_month, index, pairs`` where ``pairs`` counts pairs whose
    second sale is in that month.
    """
    import numpy as np
    import pandas as pd

    pairs = repeat_sales_pairs(silver_transactions.where(F.col("TransactionId").isNotNull()), ("County",)).where(
        F.col("County").isNotNull() &
        (F.col("first_price") > 0) & (F.col("second_price") > 0) & (F.col("first_date") < F.col("second_date")))
    rows = pairs.select(
        "County", F.trunc("first_date", "month").alias("t1"), F.trunc("second_date", "month").alias("t2"),
        (F.log(F.col("second_price")) - F.log(F.col("first_price"))).alias("r"),
    ).where(F.col("t1") < F.col("t2"))
    # Normal-equation terms: +1 on (t1,t1) and (t2,t2), -1 on (t1,t2) and (t2,t1); y: -r at t1, +r at t2.
    terms = rows.select("County", F.explode(F.array(
        F.struct(F.col("t1").alias("i"), F.col("t1").alias("j"), F.lit(1.0).alias("a"), (-F.col("r")).alias("y"),
                 F.lit(0).alias("n")),
        F.struct(F.col("t2").alias("i"), F.col("t2").alias("j"), F.lit(1.0).alias("a"), F.col("r").alias("y"),
                 F.lit(1).alias("n")),
        F.struct(F.col("t1").alias("i"), F.col("t2").alias("j"), F.lit(-1.0).alias("a"), F.lit(0.0).alias("y"),
                 F.lit(0).alias("n")),
        F.struct(F.col("t2").alias("i"), F.col("t1").alias("j"), F.lit(-1.0).alias("a"), F.lit(0.0).alias("y"),
                 F.lit(0).alias("n")),
    )).alias("e")).select("County", "e.*")
    normal = terms.groupBy("County", "i", "j").agg(F.sum("a").alias("a"), F.sum("y").alias("y"),
                                                   F.sum("n").alias("n"))

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        months = sorted(set(frame["i"]) | set(frame["j"]))
        at = {m: k for k, m in enumerate(months)}
        size = len(months)
        xtx = np.zeros((size, size))
        xty = np.zeros(size)
        count = np.zeros(size, dtype=np.int64)
        for i, j, a, y, n in frame[["i", "j", "a", "y", "n"]].itertuples(index=False):
            xtx[at[i], at[j]] += a
            if i == j:
                xty[at[i]] += y
                count[at[i]] += n
        beta = np.zeros(size)
        base = np.full(size, -1)
        for first in range(size):
            if base[first] >= 0:
                continue
            group = {first}  # the months that pairs link to this one
            while (wider := group | set(np.flatnonzero(xtx[sorted(group)].any(0)).tolist())) != group:
                group = wider
            base[sorted(group)] = first
            rest = sorted(group - {first})  # the base month's effect is 0
            if rest:
                beta[rest] = np.linalg.lstsq(xtx[np.ix_(rest, rest)], xty[rest], rcond=None)[0]
        return pd.DataFrame({"County": frame["County"].iloc[0], "month": months, "base_month": [months[b] for b in base],
                             "index": 100.0 * np.exp(beta), "pairs": count})

    return normal.groupBy("County").applyInPandas(
        solve, "County string, month date, base_month date, index double, pairs long")


def approx_distinct_postcodes(silver_transactions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per district: exact sale count and a HyperLogLog estimate of distinct postcodes."""
    postcode = F.when(F.col("Postcode") != "", F.col("Postcode"))
    return silver_transactions.where(F.col("District").isNotNull()).groupBy("District").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct(postcode, relative_error).cast("double").alias("postcodes"))


def price_quantiles_by_district(silver_transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per district and year: sale count and an approximate lower median price.

    ``percentile_approx`` returns an actual price whose rank is within
    ``n / accuracy`` of the exact median's, from mergeable per-task sketches.
    """
    return silver_transactions.where(
        F.col("District").isNotNull() & F.col("DateOfTransaction").isNotNull() & F.col("Price").isNotNull()
    ).groupBy("District", F.year("DateOfTransaction").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("Price", 0.5, accuracy).cast("double").alias("median_price"))


def top_districts_by_sales(silver_transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts with most sales per year (ties by district name)."""
    counts = silver_transactions.where(
        F.col("District").isNotNull() & F.col("DateOfTransaction").isNotNull()
    ).groupBy(F.year("DateOfTransaction").alias("year"), "District").agg(F.count(F.lit(1)).alias("sales"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("year").orderBy(F.col("sales").desc(), F.col("District").asc())))
    return ranked.where(F.col("rank") <= k).select("year", F.col("rank").cast("int"), "District", "sales")


def new_build_share(silver_transactions: DataFrame) -> DataFrame:
    """Per county and year: sales, new-build sales and their share."""
    return silver_transactions.where(
        F.col("County").isNotNull() & F.col("DateOfTransaction").isNotNull()
    ).groupBy("County", F.year("DateOfTransaction").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("OldNew").isin("Y", "y")).alias("new_builds"),
    ).withColumn("share", F.col("new_builds") / F.col("sales"))


def distinct_tuples(silver_transactions: DataFrame) -> DataFrame:
    """Distinct (TownCity, District, County) with their sale counts; NULLs kept."""
    return silver_transactions.groupBy("TownCity", "District", "County").agg(F.count(F.lit(1)).alias("sales"))


def postcode_keys(silver_transactions: DataFrame) -> DataFrame:
    """Dense ``PostcodeId`` for every distinct non-NULL postcode, in code-point order."""
    return dense_keys(silver_transactions.where(F.col("Postcode").isNotNull()), ["Postcode"], "PostcodeId")


def sale_date_attributes(silver_transactions: DataFrame) -> DataFrame:
    """Date key and calendar parts of every distinct sale date."""
    from housefeed.streaming.gold import date_attributes

    dates = silver_transactions.where(F.col("DateOfTransaction").isNotNull()).select(
        F.col("DateOfTransaction").alias("Date")).distinct()
    return date_attributes(dates)


def with_all_property_attributes(silver_transactions: DataFrame) -> DataFrame:
    """Sales whose PropertyType, OldNew and Duration are all present."""
    return silver_transactions.where(all_present("PropertyType", "OldNew", "Duration")).select(
        "TransactionId", "PropertyType", "OldNew", "Duration")


def sale_rule_flags(silver_transactions: DataFrame) -> DataFrame:
    """Every silver sale with its two not-NULL rule flags."""
    rules = {r.name: r for r in TRANSACTION_RULES}
    return silver_transactions.select(
        "TransactionId", passes(rules["valid_date"]).alias("valid_date"),
        passes(rules["valid_postcode"]).alias("valid_postcode"))


def price_index_rule_flags(silver_price_index: DataFrame) -> DataFrame:
    """Every silver price-index row with its ten present-and-non-negative flags."""
    ranged = [r for r in PRICE_INDEX_RULES if ">=" in r.predicate]
    return silver_price_index.select("Date", "RegionName", INGEST_FILE,
                                     *[passes(r).alias(r.name) for r in ranged])


def fact_sales(silver_transactions: DataFrame, dim_location: DataFrame, dim_property_type: DataFrame,
               property_type_broadcast_limit: int = 100_000) -> DataFrame:
    """One row per sale with the keys of its location, property type and date.

    The location join is a shuffle join on the full six-part address
    (null-safe); the property-type dimension is broadcast when its row
    count is under the limit (its size is bounded by the code lists).
    """
    sales = silver_transactions.select(
        "TransactionId", "Price", *LOCATION_ATTRS, F.col("PropertyType").alias("PropertyCategory"),
        flag_to_boolean("OldNew").alias("IsNew"), "Duration", "DateOfTransaction")
    loc = dim_location.select("LocationId", *[F.col(a).alias(f"_l_{a}") for a in LOCATION_ATTRS])
    loc_cond = [sales[a].eqNullSafe(loc[f"_l_{a}"]) for a in LOCATION_ATTRS]
    ptype = dim_property_type.select("PropertyTypeId", *[F.col(a).alias(f"_p_{a}")
                                                         for a in ("PropertyCategory", "IsNew", "Duration")])
    if dim_property_type.count() <= property_type_broadcast_limit:
        ptype = F.broadcast(ptype)
    ptype_cond = [sales[a] == ptype[f"_p_{a}"] for a in ("PropertyCategory", "IsNew", "Duration")]
    located = sales.join(loc, loc_cond, "left")
    typed = located.join(ptype, ptype_cond, "left")
    return typed.select("TransactionId", "Price", "LocationId", "PropertyTypeId",
                        date_key("DateOfTransaction").alias("DateKey"))


def approvals_latest_vintage(silver_approvals: DataFrame, file_order: DataFrame) -> DataFrame:
    """Per approvals month, the row from the latest delivered file."""
    ordered = _with_file_order(silver_approvals.where(F.col("Date").isNotNull()), file_order)
    latest = keep_latest(ordered, ["Date"], [F.col("_modified_at"), F.col(INGEST_FILE)])
    return latest.select("Date", "Monthly_Approvals", INGEST_FILE)


def approvals_month_gaps(silver_approvals: DataFrame) -> DataFrame:
    """Months with no usable approvals value between the first and last usable month."""
    usable = silver_approvals.where(F.col("Date").isNotNull() & F.col("Monthly_Approvals").isNotNull()).select(
        F.trunc("Date", "month").alias("month")).distinct()
    bounds = usable.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return calendar.join(usable, "month", "left_anti")


def monthly_price_vs_approvals(silver_approvals: DataFrame, silver_price_index: DataFrame,
                               file_order: DataFrame, region: str = "Kingdom Total") -> DataFrame:
    """Approvals of each month (latest delivery) beside that month's national average price."""
    usable = silver_approvals.where(F.col("Date").isNotNull() & F.col("Monthly_Approvals").isNotNull())
    ordered = _with_file_order(usable.withColumn("month", F.trunc("Date", "month")), file_order)
    latest = keep_latest(ordered, ["month"], [F.col("_modified_at"), F.col(INGEST_FILE)]).select(
        "month", F.col("Monthly_Approvals").alias("approvals"))
    national = silver_price_index.where(F.col("RegionName") == region).select(
        F.col("Date").alias("month"), F.col("AveragePrice").alias("average_price"))
    return latest.join(national, "month")


def hpi_change_consistency(silver_price_index: DataFrame) -> DataFrame:
    """Delivered twelve-month change of each region against the one recomputed from prices."""
    rows = silver_price_index.where(F.col("Date").isNotNull() & F.col("RegionName").isNotNull()
                                    & (F.col("AveragePrice") > 0))
    current = rows.where(F.col("`12m_Change`").isNotNull()).select(
        "RegionName", "Date", F.col("`12m_Change`").alias("given"), F.col("AveragePrice").alias("_price"),
        F.add_months("Date", -12).alias("_year_before"))
    earlier = rows.select(F.col("RegionName").alias("_region"), F.col("Date").alias("_date"),
                          F.col("AveragePrice").alias("_earlier_price"))
    matched = current.join(earlier, (current["RegionName"] == earlier["_region"])
                           & (current["_year_before"] == earlier["_date"]))
    single = matched.groupBy("RegionName", "Date", "given", "_price").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_earlier_price").alias("_earlier_price")).where(F.col("_n") == 1)
    recomputed = F.lit(100.0) * (F.col("_price") / F.col("_earlier_price") - F.lit(1.0))
    return single.select("RegionName", "Date", "given", recomputed.alias("recomputed")).withColumn(
        "gap", F.col("recomputed") - F.col("given"))


def union_distinct_dates(silver_price_index: DataFrame, silver_approvals: DataFrame) -> DataFrame:
    """Distinct non-NULL dates of both silver series, as a batch (no watermark)."""
    return (silver_price_index.select("Date").unionByName(silver_approvals.select("Date"))
            .where(F.col("Date").isNotNull()).distinct())
