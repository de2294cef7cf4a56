"""Missing-value profile of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """One row with ``<column>_missing_count`` for every column, in column order.

    A single aggregation: each task counts NULLs of its rows and one final
    step adds the partial counts, so the cost is one scan whatever the width.
    Counts are 0, not NULL, for an empty input.  Empty strings are not NULL.
    """
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}_missing_count") for c in df.columns])
