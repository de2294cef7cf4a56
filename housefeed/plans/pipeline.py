"""The housing-market pipeline: landing CSV feeds to bronze, silver and gold.

``Pipeline(spark, layout).refresh()`` brings the eleven tables up to date in
dependency order, commits them together and registers them in the session
catalog.  Streaming tables gain a part with what is new; the null profile and
three dimensions are rebuilt when their inputs have changed.  A refresh that
fails leaves the tables as they were, and the next one goes on where it stopped.

``undo()`` takes the last refresh back, and ``withdraw()`` wrongly delivered
sales files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from housefeed.feeds import DELIVERED_AT, INGEST_FILE, RULES_BY_TABLE, SALE_FIELDS
from housefeed.functions.parsing import strip_braces
from housefeed.operators.profile import null_profile
from housefeed.plans import catalog, gold, silver
from housefeed.sources import snapshots
from housefeed.sources.landing import file_listing
from housefeed.sources.line_store import broadcast_files
from housefeed.sources.snapshots import Snapshot, path_exists
from housefeed.sources.tables import LAYER_OF, PART, Layout, TablePart, read_parts, stream_part
from housefeed.streaming import gold as gold_stream
from housefeed.streaming.ingest import (SavedColumn, HeadedFiles, HeaderlessFiles, headed_schema, headerless_schema,
                                        ingest_feed, load_columns, with_delivery)
from housefeed.streaming.silver import METRICS_SCHEMA, SilverWriter, start

FILES_PER_BATCH = 1000
BRONZE_OF = {"approvals": "bronze_approvals", "price_index": "bronze_price_index", "price_paid": "bronze_transactions"}
FEEDS = tuple(BRONZE_OF)
DELIVERED = "delivered_dates"
SALES_BRONZE_FIELDS = [f"_c{i}" for i in range(len(SALE_FIELDS))]
# How each bronze table becomes its silver table: plan, key, partition column.
SILVER_OF = {
    "bronze_approvals": ("silver_approvals", silver.approvals, (), None),
    "bronze_price_index": ("silver_price_index", silver.price_index, (silver.DATE_TEXT, "RegionName"), "RegionName"),
    "bronze_transactions": ("silver_transactions", silver.transactions, ("TransactionId",), None),
}
HIDDEN_SILVER_FIELDS = {"silver_price_index": [T.StructField(silver.DATE_TEXT, T.StringType()),
                                               T.StructField(DELIVERED_AT, T.TimestampType())]}


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries and raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


class Pipeline:
    """One medallion pipeline over a landing folder.

    ``files_per_batch`` bounds the delivered files that one micro-batch loads into bronze; it changes speed
    only, never a table.  ``late_after_days`` is how far a price-index date may lie behind the latest one
    before the date dimension leaves it out; None keeps every date.
    """

    def __init__(self, spark: SparkSession, layout: Layout, files_per_batch: int = FILES_PER_BATCH,
                 late_after_days: int | None = 1):
        self.spark = spark
        self.layout = layout
        self.files_per_batch = files_per_batch
        self.late_after_days = late_after_days
        # Spark lists a table with many folders in one task per folder; more tasks than cores can run only send more
        # results to the driver.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)

    # ---- what is stored --------------------------------------------------------------------
    def state(self) -> Snapshot:
        """The committed state of all tables."""
        return snapshots.latest(self.spark, self.layout.snapshots)

    def parts(self, name: str) -> list[str]:
        return self.state().tables.get(name, [])

    def columns(self, name: str) -> list[SavedColumn]:
        """The saved columns of a bronze table with header lines."""
        return load_columns(self.spark, self.layout.table(name), self.parts(name))

    def schema(self, name: str, parts: Sequence[str] | None = None) -> T.StructType:
        """The columns that readers of a table see."""
        if parts is None:
            parts = self.parts(name)
        if name in ("bronze_approvals", "bronze_price_index"):
            return headed_schema(load_columns(self.spark, self.layout.table(name), parts))
        if name == "bronze_transactions":
            return headerless_schema(SALES_BRONZE_FIELDS)
        if name == "silver_approvals":
            return silver.APPROVALS_SCHEMA
        if name == "silver_price_index":
            return silver.price_index_schema(self.schema("bronze_price_index", parts))
        if name == "silver_transactions":
            return silver.TRANSACTIONS_SCHEMA
        if name == "silver_missing_data":
            profiled = self.schema("bronze_price_index")  # its own part holds all of them
            return null_profile(self.spark.createDataFrame([], profiled)).schema
        if name == "dim_date":
            return gold_stream.DIM_DATE_SCHEMA
        if name == "kept_dates":
            return gold_stream.DATE_ONLY
        return gold.declared_schema(name)

    def stored_schema(self, name: str, parts: Sequence[str]) -> T.StructType:
        """The columns of a table with those that its readers don't see."""
        visible = self.schema(name, parts)
        if name in BRONZE_OF.values():
            return with_delivery(visible)
        return T.StructType(visible.fields + HIDDEN_SILVER_FIELDS.get(name, []))

    def read(self, name: str) -> DataFrame:
        """Batch read of a stored table with its columns in table order."""
        parts = self.parts(name)
        return read_parts(self.spark, self.layout.table(name), self.schema(name, parts), parts)

    def read_stored(self, name: str) -> DataFrame:
        """A stored table with the columns that :meth:`read` leaves out."""
        parts = self.parts(name)
        return read_parts(self.spark, self.layout.table(name), self.stored_schema(name, parts), parts)

    def rule_metrics(self) -> DataFrame:
        """Rule counts of every silver table per source file: ``table, file, rule, rows, failed``."""
        counts = None
        for name in RULES_BY_TABLE:
            part = read_parts(self.spark, self.layout.metrics(name), METRICS_SCHEMA, self.parts(name))
            counts = part if counts is None else counts.unionByName(part)
        return counts

    def stored_folder(self, name: str) -> str:
        """The folder that holds a rebuilt table's rows."""
        return TablePart(self.layout.table(name), self.schema(name), self.parts(name)[-1]).folder(0)

    def file_order(self, feed: str | None = None) -> DataFrame:
        """``path, modified_at`` of every landed file, or those of one feed, for "latest delivery" choices."""
        landing = self.layout.feed(feed) if feed else self.layout.landing
        return file_listing(self.spark, landing).select("path", "modified_at")

    # ---- refresh ---------------------------------------------------------------------------
    def _target(self, state: Snapshot, name: str, part: str, replaced: bool = False) -> TablePart:
        """Where ``part`` adds rows to a table."""
        before = () if replaced else tuple(state.tables.get(name, []))
        return TablePart(self.layout.table(name), self.stored_schema(name, [*before, part]), part, before)

    def _gained(self, name: str, part: str) -> bool:
        return path_exists(self.spark, f"{self.layout.table(name)}/{PART}={part}")

    def _stream(self, name: str, part: str, schema: T.StructType) -> DataFrame:
        return stream_part(self.spark, self.layout.table(name), schema, part)

    def _load_files(self, feeds: Sequence[str], state: Snapshot, part: str) -> None:
        """Land the feeds' new files in bronze, going on from the record of files loaded so far."""
        queries = []
        for feed, name in BRONZE_OF.items():
            checkpoint = self.layout.checkpoint(name, part)
            if state.loaded and not path_exists(self.spark, checkpoint):
                known = self.layout.checkpoint(name, state.loaded)
                if path_exists(self.spark, known):
                    snapshots.copy_folder(self.spark, known, checkpoint)
            if feed in feeds:
                target = self._target(state, name, part)
                lander = HeaderlessFiles(target, SALES_BRONZE_FIELDS) if feed == "price_paid" else HeadedFiles(target)
                queries.append(ingest_feed(self.spark, self.layout.feed(feed), lander, checkpoint, self.files_per_batch))
        await_all(queries)

    def silver_writer(self, state: Snapshot, bronze: str, part: str) -> SilverWriter:
        name, plan, keys, partition_by = SILVER_OF[bronze]
        target = self._target(state, name, part)
        metrics = TablePart(self.layout.metrics(name), METRICS_SCHEMA, part, target.before)
        dates = None
        if name == "silver_price_index":
            dates = TablePart(self.layout.table(DELIVERED), gold_stream.DELIVERED_DATES, part)
        return SilverWriter(name, plan, target, metrics, RULES_BY_TABLE[name], keys, partition_by, dates)

    def _clean(self, new: Sequence[str], state: Snapshot, part: str) -> None:
        """Add what bronze has gained to the silver tables."""
        queries = []
        for bronze in new:
            writer = self.silver_writer(state, bronze, part)
            schema = self.stored_schema(bronze, [*state.tables.get(bronze, []), part])
            queries.append(start(self._stream(bronze, part, schema), writer, self.layout.checkpoint(writer.table, part)))
        await_all(queries)

    def _add_dates(self, state: Snapshot, part: str) -> None:
        """Add new dates to the date dimension: those of the price index unless late, and all of the approvals."""
        sides = {}
        if self._gained("silver_price_index", part):
            delivered = self._stream(DELIVERED, part, gold_stream.DELIVERED_DATES)
            writer = gold_stream.KeptDatesWriter(self._target(state, "kept_dates", part), self.late_after_days)
            await_all([start(delivered, writer, self.layout.checkpoint("kept_dates", part))])
            sides["price_index"] = self._stream("kept_dates", part, gold_stream.DATE_ONLY)
        if self._gained("silver_approvals", part):
            sides["approvals"] = self._stream("silver_approvals", part, silver.APPROVALS_SCHEMA).select("Date")
        if sides:
            # A stream's checkpoint belongs to its sources.
            checkpoint = self.layout.checkpoint("-".join(["dim_date", *sides]), part)
            await_all([start(reduce(DataFrame.unionByName, sides.values()),
                             gold_stream.NewDatesWriter(self._target(state, "dim_date", part)), checkpoint)])

    def _rebuild(self, changed: Sequence[str], tables: dict[str, list[str]], state: Snapshot, part: str) -> None:
        """Rebuild the tables that derive from whole inputs, where these have changed; ``tables`` gets their parts."""
        def whole(name: str) -> DataFrame:
            parts = tables.get(name, [])
            return read_parts(self.spark, self.layout.table(name), self.schema(name, parts), parts)

        derived = {
            "silver_missing_data": ("bronze_price_index", null_profile),
            "dim_region": ("silver_price_index", gold.dim_region),
            "dim_location": ("silver_transactions", gold.dim_location),
            "dim_property_type": ("silver_transactions", gold.dim_property_type),
        }
        for name, (source, plan) in derived.items():
            if source in changed and (tables.get(source) or name == "silver_missing_data"):  # a profile has one row always
                rows = plan(whole(source))
                TablePart(self.layout.table(name), rows.schema, part).write(rows)
                tables[name] = [part]

    def refresh(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Load the feeds' new files into all tables; returns ``table, layer, rows``."""
        self.update(feeds)
        return self.row_counts()

    def update(self, feeds: Sequence[str] = FEEDS) -> None:
        """The work of :meth:`refresh`, without counting the tables."""
        state = self.state()
        part = f"refresh-{state.number + 1}"
        self._load_files(feeds, state, part)
        new = [name for name in BRONZE_OF.values() if self._gained(name, part)]
        if new or state.number == 0:
            self._clean(new, state, part)
            self._add_dates(state, part)
            added = [*BRONZE_OF.values(), *[SILVER_OF[b][0] for b in BRONZE_OF.values()], "kept_dates", "dim_date"]
            tables = {name: [*state.tables.get(name, []), *([part] if self._gained(name, part) else [])]
                      for name in added}
            changed = added if state.number == 0 else [n for n in added if part in tables[n]]
            kept = {name: parts for name, parts in state.tables.items() if name not in tables}
            tables |= kept
            self._rebuild(changed, tables, state, part)
            self._commit(Snapshot(state.number + 1, tables, part, state.number, state.lineage))
        else:
            catalog.register(self)

    def _commit(self, snapshot: Snapshot) -> None:
        snapshots.commit(self.spark, self.layout.snapshots, snapshot)
        catalog.register(self)

    def refresh_dates(self) -> DataFrame:
        """Bring the tables of the approvals and price-index feeds up to date; returns the date dimension."""
        self.update(("approvals", "price_index"))
        return self.read("dim_date")

    def row_counts(self) -> DataFrame:
        rows = [(name, layer, self.read(name).count()) for name, layer in LAYER_OF.items()]
        return self.spark.createDataFrame(rows, "table string, layer string, rows bigint")

    # ---- taking deliveries back -------------------------------------------------------------
    def undo(self) -> None:
        """Put every table, and the record of loaded files, back to the state before the last refresh or withdrawal.

        The next refresh loads the files of the undone one again.  Another call goes one more state back.
        """
        state = self.state()
        if state.previous is None:
            raise ValueError("there is no refresh to undo")
        number = state.number + 1
        before = snapshots.load(self.spark, self.layout.snapshots, state.previous)
        self._commit(replace(before, number=number, lineage=number))

    def withdraw(self, files: DataFrame) -> None:
        """Take delivered sales files back, so that the sales tables end as if these had never arrived.

        ``files`` has their full paths as ``path``.  A sale that another file delivers too stays, with the
        record of the earliest of those files.  Only the parts of the tables that hold withdrawn lines are
        written anew.  The files stay in the record of loaded files, so no later refresh loads them.
        """
        state = self.state()
        part = f"withdrawal-{uuid.uuid4().hex[:12]}"
        withdrawn = broadcast_files(files.select(F.col("path").alias(INGEST_FILE)).distinct())
        tables = dict(state.tables)

        def split(name: str) -> tuple[DataFrame, DataFrame, list[str]]:
            """Rows to keep and rows to drop of the parts that hold withdrawn lines, and these parts."""
            path, parts = self.layout.table(name), tables.get(name, [])
            schema = self.stored_schema(name, parts)
            places = read_parts(self.spark, path, T.StructType([schema[INGEST_FILE], T.StructField(PART, T.StringType())]),
                                parts)
            hit = sorted(r[PART] for r in places.join(withdrawn, INGEST_FILE, "left_semi").select(PART).distinct().collect())
            rows = read_parts(self.spark, path, schema, hit)
            return (rows.join(withdrawn, INGEST_FILE, "left_anti").select(*schema.names),
                    rows.join(withdrawn, INGEST_FILE, "left_semi"), hit)

        kept_lines, _, hit = split("bronze_transactions")
        if not hit:
            return
        TablePart(self.layout.table("bronze_transactions"), kept_lines.schema, part).write(kept_lines)
        tables["bronze_transactions"] = [p for p in tables["bronze_transactions"] if p not in hit] + [part]

        kept_sales, lost_sales, hit = split("silver_transactions")
        if hit:
            lost = lost_sales.select("TransactionId")
            lines = read_parts(self.spark, self.layout.table("bronze_transactions"),
                               self.stored_schema("bronze_transactions", []), tables["bronze_transactions"])
            others = lines.join(lost, strip_braces("_c0").eqNullSafe(lost["TransactionId"]), "left_semi")
            self.silver_writer(state, "bronze_transactions", part).store(
                kept_sales.unionByName(silver.transactions(others).select(*kept_sales.columns)), 0)
            tables["silver_transactions"] = [p for p in tables["silver_transactions"] if p not in hit] + [part]
            self._rebuild(["silver_transactions"], tables, state, part)
        number = state.number + 1
        self._commit(Snapshot(number, tables, state.loaded, state.number, number))
