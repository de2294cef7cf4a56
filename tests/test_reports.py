"""Reports and analyses over one pipeline that has taken in two rounds of made-up deliveries."""

import datetime as dt

import pytest

from deliveries import TITLE, index_file, land_first_run, land_second_run, row, rows_of, sale, sales_file, write
from housefeed.feeds import INGEST_FILE, RULES_BY_TABLE
from housefeed.plans import analytics, gold, silver
from housefeed.plans.pipeline import Pipeline
from housefeed.sources.tables import Layout


@pytest.fixture(scope="module")
def pipeline(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("reports")
    landing = f"{folder}/landing"
    land_first_run(landing)
    pipeline = Pipeline(spark, Layout(root=f"{folder}/tables", landing=landing))
    pipeline.update()
    land_second_run(landing)
    write(f"{landing}/approvals/a2.csv", f"Extra,Date,{TITLE}\n7,31 Jan 24,555\n,28 Feb 24,x\n8,31 JAN 24,\n", 5)
    write(f"{landing}/price_index/src-000/hpi_3.csv", index_file(["Date", "RegionName"], [
        row("01/04/2024", "North", "A001", "oops", "0.5"), row("01/04/2024", "North ", "A001", "230", "0.5")]), 3)
    sales_file(landing, "pp_2", 4, sale(1, 260_000, "C"), sale(4, 0, "D"), sale(9, "2750000000"), sale(9, "7.00"))
    pipeline.update()
    return pipeline


def by_file(report, *columns):
    return {r.path.rsplit("/", 1)[1]: tuple(r[c] for c in columns) for r in report.collect()}


def landed_tables(pipeline, *feeds):
    return {feed: pipeline.read(f"bronze_{feed}") for feed in feeds}


def test_silver_lineage_and_missing_values_are_stored(pipeline):
    for name in RULES_BY_TABLE:
        assert pipeline.read(name).where(f"silver_source_file <=> {INGEST_FILE} AND silver_ingest_timestamp IS NOT NULL"
                                         ).count() == pipeline.read(name).count() > 0
    bronze, (profile,) = pipeline.read("bronze_price_index"), pipeline.read("silver_missing_data").collect()
    assert list(profile.asDict()) == [f"{c}_missing_count" for c in bronze.columns]
    assert (profile["Date_missing_count"], profile["RegionName_missing_count"], profile["Note_missing_count"],
            profile["AveragePrice_missing_count"], profile["Index_missing_count"]) == (0, 1, 9, 1, 12)


def test_stored_rule_counts_are_those_of_the_tables(pipeline):
    stored = pipeline.rule_metrics()
    for name, rules in RULES_BY_TABLE.items():
        rows = pipeline.read(name).collect()
        counts = {(r.file, r.rule): (r["rows"], r.failed) for r in stored.where(f"table = '{name}'").collect()}
        assert set(counts) == {(r[INGEST_FILE], rule.name) for r in rows for rule in rules}
        for (file, rule), (total, failed) in counts.items():
            of_file = [r for r in rows if r[INGEST_FILE] == file]
            column = {"valid_price": "Price", "valid_avg_price": "AveragePrice", "valid_postcode": "Postcode"}.get(rule)
            assert total == len(of_file)
            if column:
                bad = [r for r in of_file if r[column] is None or rule != "valid_postcode" and r[column] < 0]
                assert failed == len(bad)


def test_facts_carry_the_keys_of_the_dimensions(pipeline):
    sales, places, types = (pipeline.read(n) for n in ("silver_transactions", "dim_location", "dim_property_type"))
    facts = {r.TransactionId: r for r in analytics.fact_sales(sales, places, types).collect()}
    place_of = {r.LocationId: tuple(r)[1:] for r in places.collect()}
    type_of = {r.PropertyTypeId: tuple(r)[1:] for r in types.collect()}
    assert len(facts) == sales.count()
    for r in sales.collect():
        fact, known = facts[r.TransactionId], r.Postcode is not None and r.TownCity is not None
        assert place_of.get(fact.LocationId) == (tuple(r[a] for a in gold.LOCATION_ATTRS) if known else None)
        new = {"Y": True, "N": False}.get(r.OldNew)
        assert type_of.get(fact.PropertyTypeId) == (None if new is None else (r.PropertyType, new, r.Duration))
        assert fact.DateKey == (r.DateOfTransaction and r.DateOfTransaction.strftime("%d%m%Y"))


def test_sales_fields_are_named_by_position_and_rules_keep_every_row(pipeline):
    bronze = pipeline.read("bronze_transactions")
    named = silver.transactions_named(bronze)
    assert named.columns[:3] == ["TransactionId", "Price", "DateOfTransaction"] and named.columns[-1] == INGEST_FILE
    assert rows_of(named, *named.columns) == rows_of(bronze, *[f"_c{i}" for i in range(16)], INGEST_FILE)
    flags = analytics.price_index_rule_flags(pipeline.read("silver_price_index"))
    failing = flags.where("NOT valid_avg_price").collect()
    assert flags.count() == pipeline.read("silver_price_index").count() and [r.RegionName for r in failing] == ["Port, City of"]
