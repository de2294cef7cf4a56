"""Whitened embeddings: uncorrelated components of unit variance, strongest first.

Entries are first brought to whole numbers, so every sum below is exact and the result is the same however
Spark deals out the rows.  Each task sums its vectors and their products around a centre of its own; sums are
then moved to a common centre and added.  Contour integration extracts the components from the covariance, a
small matrix, and a second pass projects all vectors on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from housefeed.llm.contour import leading_eigenpairs

SCALE = 64
MERGING_TASKS = 64
ROWS_AT_ONCE = 2048
_LONGEST = 2 ** 63 - 1
_SUMS = "size int, slot int, n long, centre binary, total binary, products binary"


@dataclass
class Sums:
    """``n`` vectors less ``centre``: their total, and the total of their products entry by entry."""

    n: int
    centre: np.ndarray
    total: np.ndarray
    products: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray, centre: np.ndarray) -> Sums:
        moved = vectors - centre
        return Sums(len(moved), centre, moved.sum(axis=0), moved.T @ moved)

    def around(self, centre: np.ndarray) -> Sums:
        """The same vectors less another centre."""
        by = self.centre - centre
        cross = np.outer(self.total, by)
        return Sums(self.n, centre, self.total + self.n * by, self.products + cross + cross.T + self.n * np.outer(by, by))

    def __add__(self, other: Sums) -> Sums:
        moved = other.around(self.centre)
        return Sums(self.n + moved.n, self.centre, self.total + moved.total, self.products + moved.products)

    def to_row(self) -> tuple[int, bytes, bytes, bytes]:
        return self.n, self.centre.tobytes(), self.total.tobytes(), self.products.tobytes()

    @staticmethod
    def from_row(n: int, centre: bytes, total: bytes, products: bytes) -> Sums:
        a, b, c = (np.frombuffer(x, np.float64) for x in (centre, total, products))
        return Sums(n, a, b, c.reshape(len(a), len(a)))


def whole_vectors(column: pa.Array, scale: int = SCALE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and entries ``floor(scale * c)`` of the complete and finite vectors, length by length."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        scaled = np.floor(scale * entries.reshape(-1, length))
        usable = (np.abs(scaled) < 2.0 ** 52).all(axis=1)  # not so for NaN, infinity and null
        yield int(length), rows[usable], scaled[usable]


def _all_sums(vectors: DataFrame, scale: int) -> dict[int, Sums]:
    """The sums of all vectors of the most frequent length, the longer one if two are equally frequent."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, Sums] = {}
        for batch in batches:
            for length, _, found in whole_vectors(batch.column(0), scale):
                if len(found):
                    known = sums.get(length)
                    new = Sums.of(found, known.centre if known else np.rint(found.mean(axis=0)))
                    sums[length] = known + new if known else new
        slot = TaskContext.get().partitionId() % MERGING_TASKS
        rows = [(length, slot, *s.to_row()) for length, s in sums.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), [
                    pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()], strict=True)],
                names=["size", "slot", "n", "centre", "total", "products"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [Sums.from_row(*r) for r in rows[["n", "centre", "total", "products"]].itertuples(index=False)]
        merged = sum(parts[1:], parts[0])
        return pd.DataFrame([(rows["size"].iloc[0], rows["slot"].iloc[0], *merged.to_row())], columns=rows.columns)

    found = vectors.mapInArrow(add_up, _SUMS).groupBy("size", "slot").applyInPandas(merge, _SUMS).groupBy(
        "size").applyInPandas(merge, _SUMS)
    best = found.orderBy("n", "size", ascending=False).limit(1).collect()  # one matrix
    return {r["size"]: Sums.from_row(r["n"], bytes(r["centre"]), bytes(r["total"]), bytes(r["products"])) for r in best}


def whitened(embeddings: DataFrame, components: int = 32, scale: int = SCALE) -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Vectors that are null or hold null or non-finite entries are left out, and so are those of another length
    than most have.  ``n`` is the number of the others.  ``deviation`` is the sum over all dimensions of (n times
    the entry less the dimension's total) squared, an exact number, or null where it exceeds 64 bits.
    ``explained`` is a component's share of the variance, and ``identity_error`` how far the covariance of the
    components is from the identity.  Components without variance are left out, so equal vectors, a single
    one, or none at all give no rows.  Repeated rows count each time.
    """
    vectors = embeddings.select("embedding")
    sums = _all_sums(vectors, scale)
    schema = (f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not sums:
        return embeddings.sparkSession.createDataFrame([], schema)
    (length, found), = sums.items()
    found = found.around(found.centre + np.rint(found.total / found.n))
    n, mean = found.n, found.total / found.n
    covariance = found.products / n - np.outer(mean, mean)
    values, axes = leading_eigenpairs(covariance, components)
    weights = axes / np.sqrt(values)
    explained = values / np.trace(covariance)
    error = float(np.abs(weights.T @ covariance @ weights - np.eye(len(values))).max(initial=0.0))
    totals = found.total.astype(np.int64)
    total_square = sum(t * t for t in totals.tolist())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                for size, rows, entries in whole_vectors(part.column("embedding"), scale):
                    if size != length or not len(rows) or not len(values):
                        continue
                    moved = entries - found.centre
                    whole = moved.astype(np.int64)
                    squares, cross = (whole * whole).sum(axis=1).tolist(), (whole @ totals).tolist()
                    deviation = [n * n * s - 2 * n * c + total_square for s, c in zip(squares, cross, strict=True)]
                    times = len(values)
                    yield pa.RecordBatch.from_arrays([
                        part.column("vec_id").take(pa.array(np.repeat(rows, times))),
                        pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), len(rows))),
                        pa.array(np.full(len(rows) * times, n)),
                        pa.array([d if d <= _LONGEST else None for d in deviation], pa.int64()).take(
                            pa.array(np.repeat(np.arange(len(rows)), times))),
                        pa.array(((moved - mean) @ weights).ravel()),
                        pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(rows) * times, error))],
                        names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return embeddings.select("vec_id", "embedding").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding."""
    return whitened(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
