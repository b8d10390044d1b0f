"""Typed readers for the raw input tables.

Every table is read with a declared schema; nothing is inferred. Each table is a
Parquet dataset named ``<name>.parquet`` under one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "page_dump": "line_id bigint, file_name string, line_no bigint, xml string",
    "page_edits": "edit_id bigint, received_at timestamp, xml string",
    "search_log": (
        "query_id bigint, session_id bigint, issued_at timestamp, received_at timestamp, "
        "client string, query string, clicked_title string"
    ),
    "legacy_exports": "line_id bigint, dataset string, file_name string, line string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_page_dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_dump")


def read_page_edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_edits")


def read_search_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_log")


def read_legacy_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_exports")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")

