"""Fitting results to declared column lists, and inferring column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housefeed.functions.parsing import NUMBER_PATTERN, strip_spaces


def fit_columns(df: DataFrame, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Values that do not fit become NULL (``try_cast``); a missing column is an
    error rather than a silent NULL column.
    """
    missing = [name for name, _ in declared if name not in df.columns]
    if missing:
        raise ValueError(f"declared columns missing from the result: {missing}")
    return df.select(*[F.col(f"`{name}`").try_cast(type_name).alias(name) for name, type_name in declared])


def infer_text_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer ``int``, ``bigint``, ``double`` or ``string`` for text columns.

    One aggregation pass finds, per column, the widest type that any of its
    non-NULL values needs.  A column with no values is string.
    """
    if not columns:
        return {}
    widths = ["int", "bigint", "double", "string"]

    def width(c: str) -> Column:
        text = strip_spaces(F.col(f"`{c}`"))
        whole = F.when(text.try_cast("int").isNotNull(), 0).when(text.try_cast("bigint").isNotNull(), 1).otherwise(2)
        broken = text.contains(".") | text.contains("e") | text.contains("E")
        # One pattern decides: a number without a fraction or an exponent is whole.
        return F.when(text.rlike(NUMBER_PATTERN), F.when(broken, 2).otherwise(whole)).when(text.isNotNull(), 3)

    row = df.agg(*[F.max(width(c)).alias(f"w{i}") for i, c in enumerate(columns)]).first()
    return {c: "string" if row[f"w{i}"] is None else widths[row[f"w{i}"]] for i, c in enumerate(columns)}
