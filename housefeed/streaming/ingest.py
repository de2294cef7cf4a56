"""Bronze ingestion: every landed CSV file loaded exactly once, with lineage.

A feed folder is a stream of *file paths*, oldest first.  Each micro-batch of
new files is grouped by header line, each group is read with one CSV scan,
and the rows go to the batch's own folder.  A replayed batch overwrites its
folder, so a crash between the write and the checkpoint commit never
duplicates rows.  The checkpoint of the path stream remembers which files
were loaded, so later runs load only new files.

Headed feeds (approvals, price index) grow columns over time and may reorder
them, while Spark binds CSV fields by position and fixes a file stream's schema
when it starts.  Their fields are bound by header name, and a new column joins
the table with a type inferred from the first file that carries it.  The
headerless sales feed has a fixed all-string layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from housefeed.feeds import DELIVERED_AT, INGEST_FILE, INGEST_TIMESTAMP, LINE_PLACE
from housefeed.functions.names import check_unique, clean_name, split_header
from housefeed.functions.parsing import cast_text
from housefeed.operators.schema import infer_text_types
from housefeed.sources.landing import file_stream, read_csv_group, with_header_lines
from housefeed.sources.snapshots import path_exists
from housefeed.sources.tables import BATCH, PART, TablePart

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
                "double": T.DoubleType()}
LINEAGE_FIELDS = [T.StructField(INGEST_FILE, T.StringType()), T.StructField(INGEST_TIMESTAMP, T.TimestampType())]
DELIVERY_FIELDS = [T.StructField(DELIVERED_AT, T.TimestampType()),
                   T.StructField(LINE_PLACE, T.StructType([T.StructField("block", T.LongType()),
                                                           T.StructField("row", T.LongType())]))]


@dataclass(frozen=True)
class SavedColumn:
    """One column of a headed bronze table, as first seen."""

    name: str
    type: str
    first_file: str


_REGISTRY_FIELDS = [
    T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("first_file", T.StringType()),
]


def registry_path(table_dir: str) -> str:
    return f"{table_dir}/_columns"


def load_columns(spark: SparkSession, table_dir: str, parts: Sequence[str],
                 unfinished: tuple[str, int] | None = None) -> list[SavedColumn]:
    """The saved columns of a headed bronze table, in table order, as the given parts brought them.

    ``unfinished`` adds what the micro-batches before a given one of a part being written have saved, so a
    replayed batch sees the columns as they were before its first attempt.
    """
    path = registry_path(table_dir)
    if not path_exists(spark, path):
        return []
    wanted = F.col(PART).isin(list(parts))
    if unfinished is not None:
        wanted = wanted | ((F.col(PART) == unfinished[0]) & (F.col(BATCH) < unfinished[1]))
    schema = T.StructType([*_REGISTRY_FIELDS, T.StructField(PART, T.StringType()), T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(schema).json(path).where(wanted).orderBy("position").collect()  # one row per column
    return [SavedColumn(r["name"], r["type"], r["first_file"]) for r in rows]


def headed_schema(columns: list[SavedColumn]) -> T.StructType:
    """Bronze schema: saved columns in order, then the lineage columns."""
    return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.type]) for c in columns] + LINEAGE_FIELDS)


def headerless_schema(field_names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in field_names] + LINEAGE_FIELDS)


def with_delivery(schema: T.StructType) -> T.StructType:
    """A bronze schema with the delivery columns that its readers don't see."""
    return T.StructType(schema.fields + DELIVERY_FIELDS)


class HeadedFiles:
    """``foreachBatch`` function that lands new files of a feed with header lines."""

    def __init__(self, target: TablePart):
        self.target = target

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        # One row per new file; the batch size is bounded by maxFilesPerTrigger.
        heads = sorted((h for h in with_header_lines(files).collect() if h["header"] is not None),
                       key=lambda h: (h["modificationTime"], h["path"]))
        if not heads:
            return
        saved = load_columns(spark, self.target.path, self.target.before, (self.target.part, batch_id))
        columns = list(saved)
        known = {c.name for c in columns}
        names_of: dict[str, list[str]] = {}
        for head in heads:
            if head["header"] in names_of:
                continue
            names = names_of[head["header"]] = [clean_name(t) for t in split_header(head["header"])]
            check_unique(names)
            new = [n for n in names if n not in known]
            if new:
                types = infer_text_types(read_csv_group(spark, [head["path"]], names), new)
                columns += [SavedColumn(n, types[n], head["path"]) for n in new]
                known.update(new)
        if len(columns) > len(saved):
            self._save(spark, batch_id, columns, len(saved))

        frames = []
        for header, names in names_of.items():
            group = read_csv_group(spark, [h["path"] for h in heads if h["header"] == header], names)
            present = set(names)
            frames.append(group.select(
                *[(cast_text(F.col(f"`{c.name}`"), c.type) if c.name in present
                   else F.lit(None).cast(_SPARK_TYPES[c.type])).alias(c.name) for c in columns],
                *[f.name for f in LINEAGE_FIELDS + DELIVERY_FIELDS]))
        self.target.write(reduce(DataFrame.unionByName, frames), batch_id)

    def _save(self, spark: SparkSession, batch_id: int, columns: list[SavedColumn], old: int) -> None:
        rows = [(i, c.name, c.type, c.first_file) for i, c in enumerate(columns)][old:]
        folder = f"{registry_path(self.target.path)}/{PART}={self.target.part}/{BATCH}={batch_id}"
        spark.createDataFrame(rows, T.StructType(_REGISTRY_FIELDS)).coalesce(1).write.mode("overwrite").json(folder)


class HeaderlessFiles:
    """``foreachBatch`` function that lands new files without header lines as all-string fields."""

    def __init__(self, target: TablePart, field_names: Sequence[str]):
        self.target = target
        self.field_names = list(field_names)

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in files.select("path").collect()]  # bounded by maxFilesPerTrigger
        if paths:
            self.target.write(read_csv_group(files.sparkSession, paths, self.field_names, headed=False), batch_id)


def ingest_feed(spark: SparkSession, landing_dir: str, lander: HeadedFiles | HeaderlessFiles, checkpoint_dir: str,
                files_per_batch: int) -> StreamingQuery:
    """Start loading the files of a feed folder that its checkpoint doesn't know yet."""
    return (file_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(lander)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
