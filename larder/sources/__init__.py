"""Readers and writers: Parquet tables, CSV, JSON Lines and raw export lines."""

from larder.sources.export_lines import header_names, missing_required, parse_export, read_column_types
from larder.sources.files import (job_output_dir, read_csv, read_delimited, read_json, read_json_text,
                                  read_parquet, read_table, write_csv, write_json, write_parquet)

__all__ = [
    "header_names", "job_output_dir", "missing_required", "parse_export", "read_column_types", "read_csv",
    "read_delimited", "read_json", "read_json_text", "read_parquet", "read_table", "write_csv", "write_json",
    "write_parquet",
]
