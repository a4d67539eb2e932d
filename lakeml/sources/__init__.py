"""Readers of landing files and catalog tables, and their writers."""

from lakeml.sources.catalog import ensure_database, scan_table, split_table_name, write_table
from lakeml.sources.delimited import read_csv_with_header, read_tsv, text_schema
from lakeml.sources.feature_store import create_feature_table, feature_table_info

__all__ = [
    "create_feature_table",
    "ensure_database",
    "feature_table_info",
    "read_csv_with_header",
    "read_tsv",
    "scan_table",
    "split_table_name",
    "text_schema",
    "write_table",
]
