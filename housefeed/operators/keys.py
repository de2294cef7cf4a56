"""Dense surrogate keys in sorted order, without funnelling rows into one task.

A global ``row_number()`` over an un-partitioned window moves every row to a
single task.  Instead the distinct tuples are range-partitioned on the
attributes (Spark samples the data to pick balanced bounds), sorted within
each range, and numbered locally; a tiny table of per-range counts, one row
per range, gives each range its starting offset and is broadcast back.
The numbered ranges are checkpointed to the session's checkpoint folder
first, so the counts and the numbering read the same partitioning even if
an executor is lost and stages are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _sort_cols(attrs: Sequence[str]):
    return [F.col(f"`{a}`").asc_nulls_first() for a in attrs]


def dense_keys(df: DataFrame, attrs: Sequence[str], key: str, start: int | F.Column = 0,
               partitions: int | None = None) -> DataFrame:
    """Number the distinct ``attrs`` tuples of ``df`` ``start+1 .. start+N``.

    Order is ascending by the attributes left to right, NULL first, strings
    by code point.  The result is ``key, *attrs``; the numbering does not
    depend on how ``df`` is partitioned or ordered.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = df.select(*[F.col(f"`{a}`") for a in attrs]).distinct()
    ranged = distinct.repartitionByRange(n, *_sort_cols(attrs)).sortWithinPartitions(*_sort_cols(attrs))
    numbered = ranged.select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint(eager=True)
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    # ``offsets`` has one row per range, bounded by ``n``: safe to broadcast.
    return (numbered.join(F.broadcast(offsets), "_range")
            .select((start_col + F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias(key),
                    *[F.col(f"`{a}`") for a in attrs]))


def extend_keys(existing: DataFrame, incoming: DataFrame, attrs: Sequence[str], key: str,
                partitions: int | None = None) -> DataFrame:
    """Add tuples of ``incoming`` missing from ``existing`` without renumbering.

    Matching is null-safe on every attribute.  New tuples get keys above the
    current maximum, in sorted order with no gaps.  Returns the whole
    extended dimension ``key, *attrs``.
    """
    cond = [incoming[f"`{a}`"].eqNullSafe(existing[f"`{a}`"]) for a in attrs]
    fresh = incoming.select(*[F.col(f"`{a}`") for a in attrs]).distinct().join(
        existing.select(*[F.col(f"`{a}`") for a in attrs]), cond, "left_anti")
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top")).first()["_top"]
    added = dense_keys(fresh, attrs, key, start=int(top), partitions=partitions)
    return existing.select(key, *[F.col(f"`{a}`") for a in attrs]).unionByName(added)
