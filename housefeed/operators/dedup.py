"""Keeping one row per key: first delivered, or latest delivered.

On a batch DataFrame the survivor is chosen by an explicit order (for
example file modification time, then path, then line) as the row numbered 1
of its key.  Spark keeps only such rows of each task before the shuffle, so a
key that holds a large share of the rows never lands whole in one task.

On a streaming DataFrame the same "first seen wins" meaning comes from
Spark's stateful ``dropDuplicates``: the state store remembers every key
ever seen (no watermark, so nothing expires) and later rows of a known key
are dropped.  Fed one delivery per micro-batch in delivery order, the first
seen row is a row of the earliest delivery that carries the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], last: bool) -> DataFrame:
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    of_key = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(
        *[c.desc_nulls_last() if last else c.asc_nulls_first() for c in order_cols])
    return df.withColumn("_place", F.row_number().over(of_key)).where("_place = 1").drop("_place")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ()) -> DataFrame:
    """One row per key (NULL keys equal): the first by ``order``.

    Streaming input uses ``dropDuplicates`` and ignores ``order``: arrival
    order is the order.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(keys))
    if not order:
        return df.dropDuplicates(list(keys))
    return _pick(df, keys, order, last=False)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key (NULL keys equal): the last by ``order``."""
    return _pick(df, keys, order, last=True)
