"""Each row's predecessor within its key, without one task per key.

A window partitioned by the key sends every row of a key to one task, so a
key holding a large share of the data becomes one long task.  Here the rows
are range-partitioned on the full sort key (key, then order), which splits a
hot key across several balanced ranges.  Within a range the predecessor is
the row above; the first row of each range takes the last row of the
previous non-empty range, from a table of one row per range that is
broadcast back.  The ranged rows are checkpointed first so every use sees
the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  prefix: str = "previous_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the previous row of the same key.

    Keys compare null-safely; rows are ordered by ``order`` within a key.
    The first row of each key gets NULLs.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(f"`{c}`").asc_nulls_first() for c in [*key, *order]]
    ranged = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    tail = F.struct(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(key)],
                    *[F.col(f"`{c}`").alias(f"v{i}") for i, c in enumerate(carry)])
    last = ranged.groupBy("_range").agg(
        F.max_by(tail, F.struct(*[F.col(f"`{c}`") for c in [*key, *order]])).alias("_last"))
    # One row per range, bounded by the number of ranges: safe to broadcast.
    before = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_before"))
    in_range = Window.partitionBy("_range").orderBy(*sort_cols)
    stepped = ranged.select(
        "*", F.row_number().over(in_range).alias("_row"),
        *[F.lag(f"`{c}`").over(in_range).alias(f"_lag_k{i}") for i, c in enumerate(key)],
        *[F.lag(f"`{c}`").over(in_range).alias(f"_lag_v{i}") for i, c in enumerate(carry)],
    ).join(F.broadcast(before), "_range", "left")
    first = F.col("_row") == 1
    prev_key = [F.when(first, F.col("_before")[f"k{i}"]).otherwise(F.col(f"_lag_k{i}")) for i in range(len(key))]
    same_key = F.lit(True)
    for i, c in enumerate(key):
        same_key = same_key & prev_key[i].eqNullSafe(F.col(f"`{c}`"))
    has_previous = same_key & (~first | F.col("_before").isNotNull())
    values = {f"{prefix}{c}": F.when(has_previous, F.when(first, F.col("_before")[f"v{i}"])
                                     .otherwise(F.col(f"_lag_v{i}")))
              for i, c in enumerate(carry)}
    return stepped.select(*[F.col(f"`{c}`") for c in df.columns], *[v.alias(k) for k, v in values.items()])
