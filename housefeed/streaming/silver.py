"""Streaming silver tables with rule counts recorded per micro-batch.

Each silver stream takes what one refresh has added to bronze.  Its writer keeps
the first delivery of every key: within the micro-batch by delivery time, across
micro-batches and refreshes by leaving out the keys that the table already
holds.  The stored table is the memory of the deduplication, so it survives
restarts and follows the table when rows are taken back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from housefeed.feeds import Rule
from housefeed.operators.quality import batch_rule_metrics
from housefeed.sources.tables import TablePart

METRICS_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("file", T.StringType()),
    T.StructField("rule", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("failed", T.LongType()),
])


def without_known_keys(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key ``stored`` doesn't hold, NULL equal to NULL.

    The stored keys are first narrowed to those that ``rows`` has.  ``rows`` is usually a small share of the
    table, which Spark then sends to the stored keys instead of shuffling them all.
    """
    def same(left: DataFrame, right: DataFrame) -> list:
        return [left[f"`{k}`"].eqNullSafe(right[f"`{k}`"]) for k in keys]

    names = [F.col(f"`{k}`") for k in keys]
    incoming = rows.select(*names)
    held = stored.select(*names)
    known = held.join(incoming, same(held, incoming), "left_semi")
    return rows.join(known, same(rows, known), "left_anti")


@dataclass(frozen=True)
class SilverWriter:
    """``foreachBatch`` function that cleans new bronze rows and adds them to a silver table.

    ``metrics`` receives the number of rows and of failures of each rule per source file.  ``keys`` name
    the columns that identify a row; with none, every row is added.  ``distinct`` receives the different
    values that its columns have in the new rows, for readers that needn't open the table's many folders.
    """

    table: str
    plan: Callable[[DataFrame], DataFrame]
    target: TablePart
    metrics: TablePart
    rules: Sequence[Rule]
    keys: Sequence[str] = ()
    partition_by: str | None = None
    distinct: TablePart | None = None

    def __call__(self, bronze: DataFrame, batch_id: int) -> None:
        spark = bronze.sparkSession
        # Spark turns adaptive execution off for streams; these batches keep no state between them.
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        rows = self.plan(bronze)
        stored = self.target.stored_before(spark, batch_id) if self.keys else None
        if stored is None:
            self.store(rows, batch_id)
            return
        rows = rows.persist()
        try:
            self.store(without_known_keys(rows, stored, self.keys), batch_id)
        finally:
            rows.unpersist()

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows, then count the rules over what was written."""
        self.target.write(rows.select(*[F.col(f"`{n}`") for n in self.target.schema.names]), batch_id,
                          self.partition_by)
        written = self.target.written(rows.sparkSession, batch_id)
        # One row per file and rule.
        self.metrics.write(batch_rule_metrics(written, self.rules, self.table).coalesce(1), batch_id)
        if self.distinct is not None:
            self.distinct.write(written.select(*self.distinct.schema.names).distinct(), batch_id)


def start(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint_dir: str) -> StreamingQuery:
    """Run a stream's micro-batches through ``writer`` until no input is left."""
    return (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())
