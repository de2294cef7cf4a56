"""Made-up deliveries of the three feeds, for tests that run the pipeline."""

import datetime as dt
import os

from housefeed.feeds import PRICE_INDEX_MEASURES

TITLE = ("Monthly number of total sterling approvals for house purchase to individuals seasonally adjusted"
         "              [a]             LPMVTVX")
RAW_MEASURES = [m.replace("_Change", "%Change") for m in PRICE_INDEX_MEASURES]


def write(path, text, age_days):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(text)
    stamp = dt.datetime(2026, 1, 1).timestamp() - age_days * 86400
    os.utime(path, (stamp, stamp))


def index_file(header_first, rows, note=False):
    """Price-index CSV with every measure column; only AveragePrice and 1m%Change carry values."""
    names = header_first + ["AreaCode"] + RAW_MEASURES + (["Note"] if note else [])
    lines = [",".join(names)]
    for row in rows:
        values = dict(row)
        fields = []
        for name in names:
            value = values.get(name)
            fields.append("" if value is None else (f'"{value}"' if "," in value else value))
        lines.append(",".join(fields))
    return "\n".join(lines) + "\n"


def row(date, region, code, price, change, note=None):
    return {"Date": date, "RegionName": region, "AreaCode": code, "AveragePrice": price, "1m%Change": change,
            "Note": note}


def land_first_run(landing):
    # Made-up deliveries for the test.
    write(f"{landing}/approvals/a1.csv",
          f"Date,{TITLE}\n31 Jan 24,500\n31 Jan 24,500\n31 Mar 97,900\nn/a,700\n29 Feb 24,..\n", 30)
    write(f"{landing}/price_index/src-000/hpi_1.csv", index_file(["Date", "RegionName"], [
        row("01/01/2024", "North", "A001", "200.5", "0.5"),
        row("01/01/2024", "North", "A001", "200.5", "0.5"),
        row("01/03/2024", "North", "A001", None, None),
        row("01/03/2024", "Port, City of", "A002", "-5", "1.0"),
        row("01/03/2024", None, "A003", "oops", "1.0"),
        row("1/3/2024", "South", "A004", "100", "1.0"),
        row("31/02/2024", "South", "A004", "100", "1.0"),
    ]), 20)
    write(f"{landing}/price_paid/src-000/pp_1.csv", "\n".join([
        '"{T-1}","250000","2024-01-05"," AB1 2CD ","D","N","F","1","","Mill Lane","","Town","Dist","Shire","A","A"',
        '"T-1","250000","2024-01-05","AB1 2CD","D","N","F","1","","Mill Lane","","Town","Dist","Shire","A","A"',
        '"{T-2}","-1","2024-01-06 00:00","AB1 2CD","F","Y","L","1","","Oak Road","","Town","Dist","Shire","A","A"',
        '"{T-3}","x","bad","","T","Q","F","2","","Oak Road","","Town","Dist","Shire","A","A"',
        '"{T-4}","90000","2024-01-07"," ","D","N","F","The ""Barn"", 3","","Oak Road","","Town","Dist","Shire","A","A"',
    ]) + "\n", 20)


def land_second_run(landing):
    write(f"{landing}/price_index/src-000/hpi_2.csv", index_file(["RegionName", "Date"], [
        row("01/01/2024", "North", "A001", "999", "0.5", "revised"),
        row("01/02/2024", "North", "A001", "210", "0.5", "late"),
        row("01/04/2024", "North", "A001", "220", "0.5", "new"),
    ], note=True), 10)


def sale(number, price, status="A", town="Town"):
    return f'"{{T-{number}}}","{price}","2024-01-05","AB1 2CD","D","N","F","1","","Mill Lane","","{town}","Dist","Shire","A","{status}"'


def sales_file(landing, name, age_days, *lines):
    write(f"{landing}/price_paid/{name}.csv", "\n".join(lines) + "\n", age_days)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
