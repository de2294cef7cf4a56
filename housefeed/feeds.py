"""What the three housing feeds carry: names, measures, filled columns and rules.

The lists below are the fixed vocabulary of the feeds and of the silver
tables built from them; keep them in the order given.
"""

from __future__ import annotations

from dataclasses import dataclass

# Names given by position to the sixteen fields of the headerless sales feed.
SALE_FIELDS = [
    "TransactionId", "Price", "DateOfTransaction", "Postcode", "PropertyType", "OldNew",
    "Duration", "PAON", "SAON", "Street", "Locality", "TownCity", "District", "County",
    "PPD", "RecordStatus",
]

# Sale text columns whose outer spaces the silver table trims.
SALE_TRIMMED = ["Postcode", "PAON", "SAON", "Street", "Locality", "TownCity", "District",
                "County", "PPD", "RecordStatus"]

# The 51 price-index measures (cleaned names), in feed order.
PRICE_INDEX_MEASURES = [
    "AveragePrice", "Index", "IndexSA", "1m_Change", "12m_Change", "AveragePriceSA", "SalesVolume",
    "DetachedPrice", "DetachedIndex", "Detached1m_Change", "Detached12m_Change",
    "SemiDetachedPrice", "SemiDetachedIndex", "SemiDetached1m_Change", "SemiDetached12m_Change",
    "TerracedPrice", "TerracedIndex", "Terraced1m_Change", "Terraced12m_Change",
    "FlatPrice", "FlatIndex", "Flat1m_Change", "Flat12m_Change",
    "CashPrice", "CashIndex", "Cash1m_Change", "Cash12m_Change", "CashSalesVolume",
    "MortgagePrice", "MortgageIndex", "Mortgage1m_Change", "Mortgage12m_Change", "MortgageSalesVolume",
    "FTBPrice", "FTBIndex", "FTB1m_Change", "FTB12m_Change",
    "FOOPrice", "FOOIndex", "FOO1m_Change", "FOO12m_Change",
    "NewPrice", "NewIndex", "New1m_Change", "New12m_Change", "NewSalesVolume",
    "OldPrice", "OldIndex", "Old1m_Change", "Old12m_Change", "OldSalesVolume",
]

# Price-index measures that the silver table sets to 0.0 when missing.
PRICE_INDEX_FILLED = ["Index", "AveragePrice", "IndexSA", "SalesVolume", "NewPrice", "NewIndex",
                      "NewSalesVolume", "OldPrice", "OldIndex", "OldSalesVolume"]

# Cleaned name of the approvals series column and the name silver gives it.
APPROVALS_SERIES = ("Monthly_number_of_total_sterling_approvals_for_house_purchase_to_individuals_"
                    "seasonally_adjusted_______________a______________LPMVTVX")
APPROVALS_RENAMED = "Monthly_Approvals"

INGEST_FILE = "_ingest_file"
INGEST_TIMESTAMP = "_ingest_timestamp"
SILVER_TIMESTAMP = "silver_ingest_timestamp"
SILVER_SOURCE_FILE = "silver_source_file"

# Bronze keeps, out of sight of its readers, when each row's file was delivered and where in the file the
# row stood: the place of the file block that Spark read, then a number that grows along the block.
DELIVERED_AT = "_delivered_at"
LINE_PLACE = "_line_place"


@dataclass(frozen=True)
class Rule:
    """A named data-quality rule: a SQL predicate that should hold per row."""

    name: str
    predicate: str


def _non_negative(name: str, column: str) -> Rule:
    return Rule(name, f"`{column}` IS NOT NULL AND `{column}` >= 0")


def _present(name: str, column: str) -> Rule:
    return Rule(name, f"`{column}` IS NOT NULL")


APPROVALS_RULES = [
    _present("valid_date", "Date"),
    _present("valid_data", "Monthly_Approvals"),
]

PRICE_INDEX_RULES = [
    _present("valid_date", "Date"),
    _present("valid_region_name", "RegionName"),
    _non_negative("valid_avg_price", "AveragePrice"),
    _non_negative("valid_index", "Index"),
    _non_negative("valid_sale_vol", "SalesVolume"),
    _non_negative("valid_new_price", "NewPrice"),
    _non_negative("valid_new_index", "NewIndex"),
    _non_negative("valid_new_sales_vol", "NewSalesVolume"),
    _non_negative("valid_old_price", "OldPrice"),
    _non_negative("valid_old_index", "OldIndex"),
    _non_negative("valid_old_sales_vol", "OldSalesVolume"),
]

TRANSACTION_RULES = [
    _non_negative("valid_price", "Price"),
    _present("valid_date", "DateOfTransaction"),
    _present("valid_postcode", "Postcode"),
]

RULES_BY_TABLE = {
    "silver_approvals": APPROVALS_RULES,
    "silver_price_index": PRICE_INDEX_RULES,
    "silver_transactions": TRANSACTION_RULES,
}
