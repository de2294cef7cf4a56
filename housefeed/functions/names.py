"""Column-name cleaning for delivered CSV headers."""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters kept in a cleaned name; every other character becomes one '_'.
_NOT_NAME_CHAR = re.compile(r"[^A-Za-z0-9_]")
NOT_NAME_CHAR_PATTERN = r"[^A-Za-z0-9_]"
OUTER_SPACE_PATTERN = r"^\s+|\s+$"


def clean_name(raw: str) -> str:
    """Strip outer white space, then replace each character outside
    ``[A-Za-z0-9_]`` by ``'_'``.  Case, leading digits and runs of ``'_'``
    are kept, so ``'1m%Change'`` becomes ``'1m_Change'``."""
    return _NOT_NAME_CHAR.sub("_", raw.strip())


def clean_name_column(c: Column | str) -> Column:
    """The same cleaning as :func:`clean_name`, as a Spark expression."""
    column = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(column, OUTER_SPACE_PATTERN, ""), NOT_NAME_CHAR_PATTERN, "_")


def split_header(line: str) -> list[str]:
    """Split a CSV header line into its raw field names (quotes honoured)."""
    return next(csv.reader([line]))


def check_unique(names: list[str]) -> None:
    """Raise when two cleaned names collide, ignoring case as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        key = name.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {name!r} clash after cleaning")
        seen[key] = name


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its cleaned name."""
    names = [clean_name(c) for c in df.columns]
    check_unique(names)
    return df.toDF(*names)


def rename_required(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, failing loudly when a source column is missing."""
    missing = [old for old in mapping if old not in df.columns]
    if missing:
        raise ValueError(f"columns to rename are missing: {missing}")
    return df.withColumnsRenamed(mapping)
