import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from deliveries import TITLE, index_file, land_first_run, land_second_run, row, rows_of, sale, sales_file, write
from housefeed.feeds import RULES_BY_TABLE
from housefeed.operators.quality import rule_report
from housefeed.plans import catalog
from housefeed.plans.pipeline import Pipeline
from housefeed.sources.tables import LAYER_OF, Layout, TablePart, read_parts


def test_two_runs_on_one_checkpoint(spark, scratch):
    landing = f"{scratch}/landing"
    land_first_run(landing)
    pipeline = Pipeline(spark, Layout(root=f"{scratch}/tables", landing=landing))
    first = {r.table: r.rows for r in pipeline.refresh().collect()}
    assert first["bronze_approvals"] == 5 and first["silver_approvals"] == 5
    assert first["bronze_price_index"] == 7 and first["silver_price_index"] == 6
    assert first["bronze_transactions"] == 5 and first["silver_transactions"] == 4
    assert first["dim_location"] == 2

    approvals = {r.Date for r in pipeline.read("silver_approvals").collect()}
    assert dt.date(1997, 3, 31) in approvals and None in approvals

    land_second_run(landing)
    second = {r.table: r.rows for r in pipeline.refresh().collect()}
    assert second["bronze_price_index"] == 10 and second["silver_price_index"] == 8

    bronze = pipeline.read("bronze_price_index")
    assert "Note" in bronze.columns
    assert bronze.where("Note IS NULL").count() == 7
    north = pipeline.read("silver_price_index").where("RegionName = 'North' AND Date = '2024-01-01'").collect()
    assert [r.AveragePrice for r in north] == [200.5]
    prices = {r.RegionName: r.AveragePrice for r in pipeline.read("silver_price_index")
              .where("Date = '2024-03-01'").collect()}
    assert prices["North"] == 0.0 and prices["Port, City of"] == -5.0 and prices[None] == 0.0

    dates = {r.Date for r in pipeline.read("dim_date").collect()}
    assert dt.date(2024, 4, 1) in dates and dt.date(2024, 2, 1) not in dates
    april = pipeline.read("dim_date").where("Date = '2024-04-01'").first()
    assert tuple(april) == (dt.date(2024, 4, 1), "01042024", 2024, 4, "Apr", 1)

    regions = sorted(tuple(r) for r in pipeline.read("dim_region").collect())
    assert regions == [(1, "North", "A001"), (2, "Port, City of", "A002"), (3, "South", "A004")]
    types = sorted(tuple(r) for r in pipeline.read("dim_property_type").collect())
    assert types == [(1, "D", False, "F"), (2, "F", True, "L")]
    paons = {r.PAON for r in pipeline.read("dim_location").collect()}
    assert paons == {"1", 'The "Barn", 3'}

    tables = {name: (pipeline.read(name), rules) for name, rules in RULES_BY_TABLE.items()}
    failed = {(r.table, r.rule): r.failed for r in rule_report(tables).collect()}
    assert failed[("silver_approvals", "valid_date")] == 1 and failed[("silver_approvals", "valid_data")] == 1
    assert failed[("silver_price_index", "valid_date")] == 2
    assert failed[("silver_price_index", "valid_region_name")] == 1
    assert failed[("silver_price_index", "valid_avg_price")] == 1
    assert failed[("silver_transactions", "valid_price")] == 2
    assert failed[("silver_transactions", "valid_date")] == 1
    assert failed[("silver_transactions", "valid_postcode")] == 1

    third = {r.table: r.rows for r in pipeline.refresh().collect()}
    assert third == second


def test_late_dates_go_whatever_the_size_of_files_and_batches(spark, tmp_path):
    """Made-up deliveries: an old date right after a new one is late; one delivery read in parts keeps all its dates."""
    days = [f"01/{month:02d}/2023" for month in range(12, 0, -1)]
    landing = f"{tmp_path}/landing"
    write(f"{landing}/price_index/a.csv", index_file(["Date", "RegionName"], [
        row(day, "North", "A001", "100", "1.0") for day in days]), 20)
    write(f"{landing}/price_index/b.csv", index_file(["Date", "RegionName"], [
        row("01/06/2020", "North", "A001", "100", "1.0"), row("01/02/2024", "North", "A001", "100", "1.0")]), 19)
    write(f"{landing}/approvals/a1.csv", f"Date,{TITLE}\n31 Jan 24,500\n", 30)
    for files_per_batch in (1, 10):
        pipeline = Pipeline(spark, Layout(root=f"{tmp_path}/tables-{files_per_batch}", landing=landing), files_per_batch)
        dates = {r.Date for r in pipeline.refresh_dates().collect()}
        assert dates == {dt.date(2023, m, 1) for m in range(1, 13)} | {dt.date(2024, 2, 1), dt.date(2024, 1, 31)}


def sales_pipeline(spark, folder, **options):
    for feed in ("approvals", "price_index", "price_paid"):
        os.makedirs(f"{folder}/landing/{feed}", exist_ok=True)
    return Pipeline(spark, Layout(root=f"{folder}/tables", landing=f"{folder}/landing"), **options)


SILVER = ("TransactionId", "Price", "silver_source_file")


def test_a_refresh_that_fails_leaves_the_old_tables_and_is_resumed(spark, tmp_path, monkeypatch):
    """Made-up sales: the second refresh breaks after it has written silver."""
    pipeline = sales_pipeline(spark, tmp_path)
    sales_file(pipeline.layout.landing, "a", 30, sale(1, 100))
    pipeline.update()
    sales_file(pipeline.layout.landing, "b", 20, sale(2, 200, town="Elsewhere"))

    def broken(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(Pipeline, "_rebuild", broken)
        with pytest.raises(OSError):
            pipeline.update()
    assert rows_of(pipeline.read("silver_transactions"), "TransactionId") == [("T-1",)]
    assert spark.table("bronze.bronze_transactions").count() == 1 == pipeline.read("dim_location").count()
    sales_file(pipeline.layout.landing, "c", 10, sale(3, 300))
    counts = {r.table: r.rows for r in pipeline.refresh().collect()}
    assert counts["bronze_transactions"] == counts["silver_transactions"] == 3 and counts["dim_location"] == 2
    assert {r.table: r.rows for r in pipeline.refresh().collect()} == counts


def test_a_large_partition_is_written_by_many_tasks_and_small_ones_together(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("IF(id % 10 = 0, CAST(id % 7 AS string), 'large') AS region", "uuid() AS text")
    target = TablePart(f"{tmp_path}/table", rows.schema, "one")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        target.write(rows, partition_by="region")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {os.path.basename(d): len(glob.glob(f"{d}/part-*")) for d in glob.glob(f"{target.folder(0)}/region=*")}
    # A small region has one file, unless its rows went the same way as those of the large one.
    assert files.pop("region=large") > 3 and len(files) == 7 and sorted(files.values())[4] == 1


def test_catalog_shows_the_tables_with_their_own_columns(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    land_first_run(landing)
    pipeline = Pipeline(spark, Layout(root=f"{tmp_path}/tables", landing=landing))
    pipeline.update()
    shown = {}
    for r in catalog.published_columns(spark).orderBy("position").collect():
        shown.setdefault((r.layer, r.table, r.quality, r.comment), []).append(r.column)
    assert shown == {(layer, name, None if layer == "gold" else layer, "Date Dimension" if name == "dim_date" else None):
                     pipeline.read(name).columns for name, layer in LAYER_OF.items()}
    assert rows_of(spark.table("silver.silver_price_index"), "Date", "RegionName") == rows_of(
        pipeline.read("silver_price_index"), "Date", "RegionName")
    assert shown[("bronze", "bronze_approvals", "bronze", None)][-2:] == ["_ingest_file", "_ingest_timestamp"]


def test_folders_of_many_regions_are_listed_in_few_tasks(spark, tmp_path):
    """Made-up price index of 60 regions, each of which has a folder of its own."""
    write(f"{tmp_path}/landing/price_index/a.csv", index_file(["Date", "RegionName"], [
        row("01/01/2024", f"Region {i}", f"A{i}", "100", "1.0") for i in range(60)]), 20)
    write(f"{tmp_path}/landing/approvals/a1.csv", f"Date,{TITLE}\n31 Jan 24,500\n", 30)
    tracker = spark.sparkContext.statusTracker()
    earlier = set(tracker.getJobIdsForGroup())
    pipeline = Pipeline(spark, Layout(root=f"{tmp_path}/tables", landing=f"{tmp_path}/landing"))
    assert {r.Date for r in pipeline.refresh_dates().collect()} == {dt.date(2024, 1, 1), dt.date(2024, 1, 31)}
    assert pipeline.read("silver_price_index").count() == 60
    jobs = [tracker.getJobInfo(job) for job in set(tracker.getJobIdsForGroup()) - earlier]
    stages = [tracker.getStageInfo(stage) for job in jobs if job for stage in job.stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < 60


def test_reading_one_part_lists_only_its_files(spark, scratch):
    rows = {part: spark.createDataFrame([(part,)], "name string") for part in ("a", "b")}
    for part, df in rows.items():
        TablePart(f"{scratch}/table", df.schema, part).write(df)
    read = read_parts(spark, f"{scratch}/table", rows["a"].schema, ["a"])
    assert [r.name for r in read.collect()] == ["a"]
    assert read.inputFiles() and all("/part=a/" in f for f in read.inputFiles())
