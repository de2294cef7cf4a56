"""The feed service's line store: delivered files kept line by line as tables.

``landing_files`` catalogs every delivered file (``file_id, feed, path,
modified_at, header``); ``approval_lines``, ``index_lines`` and
``paid_lines`` hold each data line as ``file_id, line_no, _c0, _c1, ...``,
where ``_cK`` is field K+1 of the line in the file's own order.

Headed feeds may reorder their columns, so a field is found by the name its
file's header gives it.  There are few different headers, so each named column
is a plain choice between line fields by the kind of header of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from housefeed.functions.names import clean_name_column

LINE_TABLES = {"approvals": "approval_lines", "price_index": "index_lines", "price_paid": "paid_lines"}

# Above this many delivered files, what is known per file is joined by shuffle
# instead of broadcast.
BROADCAST_FILE_LIMIT = 200_000


def catalog(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(f"{store_dir}/landing_files.parquet")


def lines(spark: SparkSession, store_dir: str, feed: str) -> DataFrame:
    return spark.read.parquet(f"{store_dir}/{LINE_TABLES[feed]}.parquet")


def header_tokens(files: DataFrame) -> DataFrame:
    """``file_id, feed, path, modified_at, position, raw, name`` per header token (0-based)."""
    return files.where(F.col("header").isNotNull()).select(
        "file_id", "feed", "path", "modified_at",
        F.posexplode(F.split(F.col("header"), ",")).alias("position", "raw"),
    ).withColumn("name", clean_name_column("raw"))


def broadcast_files(files: DataFrame) -> DataFrame:
    """``files``, one row per delivered file, marked for broadcast if there are few enough."""
    return F.broadcast(files) if files.count() <= BROADCAST_FILE_LIMIT else files


def by_header_name(spark: SparkSession, store_dir: str, feed: str) -> tuple[DataFrame, list[str]]:
    """Lines of a headed feed with each field under its cleaned header name.

    Returns the DataFrame (``file_id, line_no`` then one string column per
    name, NULL where a file lacks the column) and the names in first-seen
    order (file order, then header position).
    """
    files = catalog(spark, store_dir).where(F.col("feed") == feed)
    tokens = header_tokens(files)
    first_seen = tokens.groupBy("name").agg(F.min(F.struct("modified_at", "file_id", "position")).alias("o"))
    names = [r["name"] for r in first_seen.orderBy("o").collect()]  # one row per column name
    # Files come with few different headers: one row per name and place that it has in some header.
    headers: dict[str, dict[int, list[str]]] = {}
    for row in tokens.join(files.select("file_id", "header"), "file_id").groupBy("name", "position").agg(
            F.array_sort(F.collect_set("header")).alias("headers")).orderBy("name", "position").collect():
        headers.setdefault(row["name"], {})[row["position"]] = row["headers"]
    kinds = {header: i for i, header in enumerate(sorted({h for p in headers.values() for hs in p.values() for h in hs}))}
    kind = F.element_at(F.create_map(*[F.lit(v) for pair in kinds.items() for v in pair]), F.col("header"))
    of_file = files.where(F.col("header").isNotNull()).select("file_id", kind.alias("_kind"))
    joined = lines(spark, store_dir, feed).join(broadcast_files(of_file), "file_id")

    def field(name: str) -> Column:
        """The field itself where all headers agree on its place, else a choice by the kind of header."""
        places = headers[name]
        if sum(map(len, places.values())) == len(kinds) and len(places) == 1:
            return F.col(f"_c{next(iter(places))}")
        value = F.lit(None).cast("string")
        for place, of in places.items():
            value = F.when(F.col("_kind").isin([kinds[h] for h in of]), F.col(f"_c{place}")).otherwise(value)
        return value

    return joined.select("file_id", "line_no", *[field(n).alias(n) for n in names]), names
