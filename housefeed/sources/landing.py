"""Reading delivered CSV files from a landing folder.

Landing folders are plain folders of ``.csv`` files, possibly nested
(``<feed>/<source>/<file>.csv``).  Headed feeds may reorder or add columns
from one file to the next, so their files are read in groups that share a
header line, each group with one CSV scan, and fields are bound to columns
by header name.  Header lines are read on the executors, a few kilobytes
per file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housefeed.feeds import DELIVERED_AT, INGEST_FILE, INGEST_TIMESTAMP, LINE_PLACE

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# The CSV dialect of every feed: comma separated, '"' quoted, quotes inside a
# field doubled, empty field means NULL.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Files older than the newest seen file are still new to a stream: archive
# deliveries can be years older than their neighbours.
MAX_FILE_AGE = "36500d"


def file_listing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """``path, modified_at, length`` of every ``.csv`` file under ``landing_dir``.

    Only file metadata is read; the ``content`` column is pruned away.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .load(landing_dir)
            .select("path", F.col("modificationTime").alias("modified_at"), "length"))


def file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int) -> DataFrame:
    """Streaming ``path, modificationTime`` of new ``.csv`` files, oldest first."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE)
            .load(landing_dir)
            .select("path", "modificationTime"))


def _local_path(uri: str) -> str:
    return unquote(urlparse(uri).path)


def _first_line(uri: str) -> str | None:
    import pyarrow.fs as pafs

    if uri.startswith("file:") or "://" not in uri:
        fs, path = pafs.LocalFileSystem(), _local_path(uri) if uri.startswith("file:") else uri
    else:
        fs, path = pafs.FileSystem.from_uri(uri)
    head = b""
    with fs.open_input_stream(path) as stream:
        while b"\n" not in head:
            chunk = stream.read(1 << 16)
            if not chunk:
                break
            head += chunk
    if not head:
        return None
    line = head.split(b"\n", 1)[0].rstrip(b"\r")
    return line.decode("utf-8-sig")


def _heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch.copy()
        batch["header"] = [_first_line(p) for p in batch["path"]]
        yield batch


def with_header_lines(files: DataFrame) -> DataFrame:
    """Add ``header``, the first line of each file in ``files.path``, read on the executors."""
    schema = T.StructType(list(files.schema.fields) + [T.StructField("header", T.StringType())])
    return files.mapInPandas(_heads, schema)


def read_csv_group(spark: SparkSession, paths: Sequence[str], names: Sequence[str],
                   headed: bool = True) -> DataFrame:
    """Read files sharing one field layout, naming fields ``names`` in order.

    All fields are read as strings.  Adds ``_ingest_file`` (the file's full
    path), ``_ingest_timestamp`` (load time) and the delivery columns that order
    records: the file's modification time and the place of the line.
    """
    positional = T.StructType([T.StructField(f"_f{i}", T.StringType()) for i in range(len(names))])
    df = (spark.read.schema(positional).options(**CSV_OPTIONS).option("header", headed).csv(list(paths)))
    return df.select(
        *[F.col(f"_f{i}").alias(name) for i, name in enumerate(names)],
        F.col("_metadata.file_path").alias(INGEST_FILE),
        F.current_timestamp().alias(INGEST_TIMESTAMP),
        F.col("_metadata.file_modification_time").alias(DELIVERED_AT),
        F.struct(F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias(LINE_PLACE),
    )
