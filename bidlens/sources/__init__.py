"""Readers and writers: Parquet tables, JSON Lines payloads and CSV folders."""

from bidlens.sources.tables import read_table, table_path
from bidlens.sources.json_lines import parse_payloads, read_impressions_json, malformed_messages
from bidlens.sources.csv_folder import write_csv, read_csv_as_text

__all__ = [
    "read_table", "table_path", "parse_payloads", "read_impressions_json",
    "malformed_messages", "write_csv", "read_csv_as_text",
]
