"""Read the raw input tables of a catalog folder.

A catalog folder holds one Parquet table per raw input: ``rest_records``,
``graph_records``, ``export_rows``, ``page_log``, ``studio_allowlist`` and
``lookup_requests``. Each is read lazily so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmark.schemas import (
    ALLOWLIST_SCHEMA,
    EXPORT_SCHEMA,
    GRAPH_SCHEMA,
    LOOKUP_SCHEMA,
    PAGE_LOG_SCHEMA,
    REST_SCHEMA,
)

# Declared schema of each raw table: reading with it skips footer-based inference.
RAW_SCHEMAS = {
    "rest_records": REST_SCHEMA,
    "graph_records": GRAPH_SCHEMA,
    "export_rows": EXPORT_SCHEMA,
    "page_log": PAGE_LOG_SCHEMA,
    "studio_allowlist": ALLOWLIST_SCHEMA,
    "lookup_requests": LOOKUP_SCHEMA,
}
RAW_TABLES = tuple(RAW_SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one raw table inside a catalog folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one raw table of a catalog folder with its declared schema."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one catalog, as lazy DataFrames."""

    rest: DataFrame
    graph: DataFrame
    export: DataFrame
    allowlist: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "RawTables":
        return cls(
            rest=read_table(spark, tables_dir, "rest_records"),
            graph=read_table(spark, tables_dir, "graph_records"),
            export=read_table(spark, tables_dir, "export_rows"),
            allowlist=read_table(spark, tables_dir, "studio_allowlist"),
        )
