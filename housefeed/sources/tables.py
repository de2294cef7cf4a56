"""Where the pipeline keeps its tables, and how rows are added to and read from them.

Every table is a Parquet folder under one root folder.  A refresh adds rows in
a part of its own, with one sub-folder per micro-batch
(``part=<refresh>/batch=<id>``) that a replayed batch overwrites, which makes
the writes idempotent.  Readers name the parts that count; they never see the
columns ``part`` and ``batch``, nor the delivery columns that bronze keeps for
ordering records.

The root must be on storage every executor can reach.  By default it lies
under the folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housefeed.sources.snapshots import newest_number, path_exists, read_json, write_json

PART = "part"
BATCH = "batch"
FOLDER_FIELDS = [T.StructField(PART, T.StringType()), T.StructField(BATCH, T.LongType())]

# Write option that keeps Spark's "_SUCCESS" marker out of table folders that
# streams read file by file.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Delivered text takes about a third less room than with Spark's default codec.
SMALL_FILES = {"compression": "zstd"}

LAYER_OF = {
    "bronze_approvals": "bronze", "bronze_price_index": "bronze", "bronze_transactions": "bronze",
    "silver_approvals": "silver", "silver_missing_data": "silver", "silver_price_index": "silver",
    "silver_transactions": "silver",
    "dim_date": "gold", "dim_region": "gold", "dim_location": "gold", "dim_property_type": "gold",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_root(spark: SparkSession, name: str = "housefeed") -> str:
    """A fresh folder for one pipeline under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Layout:
    """Folders of one pipeline: landing feeds in, layered tables out."""

    root: str
    landing: str
    feed_dirs: dict[str, str] = field(default_factory=lambda: {
        "approvals": "approvals", "price_index": "price_index", "price_paid": "price_paid"})

    def feed(self, feed: str) -> str:
        return f"{self.landing.rstrip('/')}/{self.feed_dirs[feed]}"

    def table(self, name: str) -> str:
        return f"{self.root}/{LAYER_OF.get(name, 'extra')}/{name}"

    def checkpoint(self, name: str, part: str) -> str:
        return f"{self.root}/_checkpoints/{part}/{name}"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/_snapshots"

    def metrics(self, table: str) -> str:
        return f"{self.root}/_metrics/{table}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/_quarantine"


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: Sequence[str],
               unfinished: tuple[str, int] | None = None) -> DataFrame:
    """The rows of the given parts of a table, columns as in ``schema``.

    ``unfinished`` adds the micro-batches before a given one of the part that is being written.
    """
    # Only the folders of these parts are listed; the table may hold many more.
    folders = [f"{path}/{PART}={part}" for part in parts]
    wanted = F.lit(True)
    if unfinished is not None and path_exists(spark, f"{path}/{PART}={unfinished[0]}"):
        folders.append(f"{path}/{PART}={unfinished[0]}")
        wanted = (F.col(PART) != unfinished[0]) | (F.col(BATCH) < unfinished[1])
    if not folders or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType(schema.fields + FOLDER_FIELDS)).option("basePath", path).parquet(
        *folders).where(wanted)
    return stored.select(*[F.col(f"`{n}`") for n in schema.names])


def stream_part(spark: SparkSession, path: str, schema: T.StructType, part: str) -> DataFrame:
    """The rows that one part of a table holds or gains, as a stream."""
    return spark.readStream.schema(schema).parquet(f"{path}/{PART}={part}").select(
        *[F.col(f"`{n}`") for n in schema.names])


@dataclass(frozen=True)
class TablePart:
    """The place in a table where one refresh adds its rows, after those of the parts in ``before``."""

    path: str
    schema: T.StructType
    part: str
    before: tuple[str, ...] = ()

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{PART}={self.part}/{BATCH}={batch_id}"

    def write(self, rows: DataFrame, batch_id: int = 0, partition_by: str | None = None) -> None:
        """Store one micro-batch, replacing an earlier attempt.

        With ``partition_by`` there is one folder per value; Spark splits the rows of a large one over many
        tasks and puts small ones together.
        """
        writer = (rows.hint("rebalance", F.col(partition_by)) if partition_by else rows).write
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.mode("overwrite").options(**NO_SUCCESS_MARKER, **SMALL_FILES).parquet(self.folder(batch_id))

    def stored_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """What the table held before this micro-batch; None if nothing."""
        if not self.before and batch_id == 0:
            return None
        return read_parts(spark, self.path, self.schema, self.before, (self.part, batch_id))

    def written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows just stored by a micro-batch."""
        return spark.read.schema(self.schema).parquet(self.folder(batch_id)).select(
            *[F.col(f"`{n}`") for n in self.schema.names])


def current_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a table kept by :func:`replace_table`; None before its first version."""
    number = newest_number(spark, f"{path}/_versions")
    return None if number is None else spark.read.parquet(read_json(spark, f"{path}/_versions/{number}.json")["folder"])


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as the new version of a table, then switch readers to it; returns the stored rows.

    ``rows`` may derive from the version that they replace, and a write that fails leaves that one in place.
    """
    spark = rows.sparkSession
    folder = f"{path}/version-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    write_json(spark, f"{path}/_versions/{(newest_number(spark, f'{path}/_versions') or 0) + 1}.json", {"folder": folder})
    return spark.read.parquet(folder)
