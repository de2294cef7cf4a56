import contextlib
import io

from pyspark.sql import functions as F

from housefeed.operators.dedup import keep_first, keep_latest
from housefeed.plans import analytics, silver


def plan_text(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_silver_typing_has_no_python_step(spark, scratch):
    names = [f"_c{i}" for i in range(16)]
    bronze = spark.createDataFrame([tuple(["x"] * 16) + ("f", None)],
                                   ", ".join(f"{n} string" for n in names) + ", _ingest_file string, "
                                   "_ingest_timestamp timestamp")
    plan = plan_text(silver.transactions(bronze))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_grouped_analysis_pushes_filters_and_prunes(spark, scratch):
    path = f"{scratch}/sales"
    spark.createDataFrame([("D1", "C1", "Y", "2020-01-01", 1)],
                          "District string, County string, OldNew string, DateOfTransaction string, Price int") \
        .withColumn("DateOfTransaction", F.to_date("DateOfTransaction")).write.parquet(path)
    plan = plan_text(analytics.new_build_share(spark.read.parquet(path)))
    assert "PushedFilters: [IsNotNull(County), IsNotNull(DateOfTransaction)]" in plan
    assert "ReadSchema: struct<County:string,OldNew:string,DateOfTransaction:date>" in plan
    assert "partial_count" in plan


def test_one_row_per_key_sorts_rows_as_they_are(spark):
    records = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), (None, 3, "z"), (None, None, "w")], "k string, n int, v string")
    for pick, kept in ((keep_first, {"x", "w"}), (keep_latest, {"y", "z"})):
        picked = pick(records, ["k"], ["n"])
        assert {r.v for r in picked.collect()} == kept and picked.columns == records.columns
        plan = plan_text(picked)
        assert "SortAggregate" not in plan
        # A frequent key is reduced in every task before the shuffle.
        assert plan.index("WindowGroupLimit") < plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_measures_that_are_numbers_are_not_parsed_again(spark):
    bronze = spark.createDataFrame([("01/02/2024", "R", 1.5, "2.5", "f")],
                                   "Date string, RegionName string, AveragePrice double, Index string, _ingest_file string")
    typed = silver.price_index(bronze)
    assert (typed.first().AveragePrice, typed.first().Index) == (1.5, 2.5)
    assert "AveragePrice" in plan_text(typed) and "cast(AveragePrice" not in plan_text(typed)
