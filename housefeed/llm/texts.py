"""Whole texts in Arrow batches: the frame that the operators' Python functions run in.

Only the named columns travel to Python, so further columns of a table, whatever their names, never
reach an operator.  Batches are cut by text size before they become Python objects, which bounds a
task's memory however long the texts are.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:], strict=False):
        if stop > start:
            yield batch.slice(start, stop - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one entry more than texts)."""
    joined = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = joined.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def map_texts(documents: DataFrame, keep: Sequence[str], schema: str,
              start: Callable[[], Callable[[list[str]], list[tuple]]], text: str = "text") -> DataFrame:
    """One output row per document: the ``keep`` columns, then ``schema`` computed from its text.

    ``start`` runs once per task and returns the function that maps a list of texts (null becomes
    empty) to one tuple of values per text.
    """
    source = documents.select(*keep, text)
    made: StructType = _parse_datatype_string(schema)
    out = StructType([*source.select(*keep).schema.fields, *made.fields])
    arrow = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part in text_slices(batch, text):
                rows = function([t or "" for t in part.column(text).to_pylist()])
                columns = zip(*rows, strict=True)
                arrays = [pa.array(list(c), f.type) for c, f in zip(columns, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keep), *arrays],
                                                 names=[*keep, *arrow.names])

    return source.mapInArrow(run, out)


def keep_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` is in ``ids``, null matching null; all columns as they were."""
    wanted = ids.select(F.col("doc_id").alias("doc_id"))
    return documents.join(wanted, documents["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    It is the one ``spark.checkpoint.dir`` names; a temporary one is made only where that is unset, as
    on a single machine.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and stored in the checkpoint folder."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def map_text_parts(documents: DataFrame, keep: Sequence[str], schema: str,
                   function: Callable[[pa.RecordBatch], tuple[np.ndarray, list]], text: str = "text") -> DataFrame:
    """Any number of rows for each document: the ``keep`` columns, then ``schema``.

    ``function`` maps a slice of rows to the places in it that the output rows come from, and to the
    arrays of ``schema``.
    """
    made: StructType = _parse_datatype_string(schema)
    out = StructType([*documents.select(*keep).schema.fields, *made.fields])
    arrow = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                rows, arrays = function(part)
                kept = [part.column(k).take(pa.array(rows)) for k in keep]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(pa.array(a, f.type) for a, f in zip(arrays, arrow, strict=True))],
                    names=[*keep, *arrow.names])

    return documents.mapInArrow(run, out)
