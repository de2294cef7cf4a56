"""The pipeline's tables in the session catalog, under their layers.

Users find each table as ``bronze.<name>``, ``silver.<name>`` or ``gold.<name>``,
with exactly its own columns in their order, the ``quality`` property of its
layer and its comment.  These are views on the stored files, which are external
tables in a database of their own; a view names the committed parts, so a
running refresh shows in no table before it is complete.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from housefeed.sources.snapshots import path_exists
from housefeed.sources.tables import FOLDER_FIELDS, LAYER_OF, PART

if TYPE_CHECKING:
    from housefeed.plans.pipeline import Pipeline

FILES = "housefeed_files"
COMMENTS = {"dim_date": "Date Dimension"}
QUALITY_LAYERS = ("bronze", "silver")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(pipeline: Pipeline) -> None:
    """Make the catalog show the committed state of every table."""
    spark, layout = pipeline.spark, pipeline.layout
    state = pipeline.state()
    for database in (FILES, *sorted(set(LAYER_OF.values()))):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, layer in LAYER_OF.items():
        parts = state.tables.get(name, [])
        visible = pipeline.schema(name, parts)
        stored = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in visible.fields + FOLDER_FIELDS)
        path = layout.table(name)
        if path_exists(spark, path):
            # Dropping an external table leaves its files alone.
            spark.sql(f"DROP TABLE IF EXISTS {FILES}.{name}")
            spark.sql(f"CREATE TABLE {FILES}.{name} ({stored}) USING parquet LOCATION {_quote(path)}")
            source = f"{FILES}.{name} WHERE {PART} IN ({', '.join(map(_quote, parts or ['']))})"
            columns = ", ".join(f"`{c}`" for c in visible.names)
        else:
            source = "VALUES (1) WHERE false"
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in visible.fields)
        comment = f" COMMENT {_quote(COMMENTS[name])}" if name in COMMENTS else ""
        properties = f" TBLPROPERTIES ('quality' = '{layer}')" if layer in QUALITY_LAYERS else ""
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name}{comment}{properties} AS SELECT {columns} FROM {source}")


def published_tables(spark: SparkSession) -> DataFrame:
    """``table, layer, quality, comment`` as the catalog reports them."""
    return spark.createDataFrame([(name, layer, *_described(spark, layer, name)) for name, layer in LAYER_OF.items()],
                                 "table string, layer string, quality string, comment string")


def published_columns(spark: SparkSession) -> DataFrame:
    """One row per column of every table, as the catalog reports them."""
    rows = []
    for name, layer in LAYER_OF.items():
        described = _described(spark, layer, name)
        rows += [(layer, name, place, column, *described)
                 for place, column in enumerate(spark.table(f"{layer}.{name}").columns, 1)]
    return spark.createDataFrame(rows, "layer string, table string, position int, column string, quality string, "
                                       "comment string")


def _described(spark: SparkSession, layer: str, name: str) -> tuple[str | None, str | None]:
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {layer}.{name}").collect()}
    return properties.get("quality"), spark.catalog.getTable(f"{layer}.{name}").description
