"""Readers and writers: company export lines, labelled tables and result files."""

from .export import (
    LineLayout,
    classify_lines,
    company_rows,
    export_line_ids,
    quarantine_rows,
    split_lines,
)
from .results import read_csv_table, write_csv_table, write_curve_files, read_curve_files

__all__ = [
    "LineLayout",
    "classify_lines",
    "company_rows",
    "export_line_ids",
    "quarantine_rows",
    "split_lines",
    "read_csv_table",
    "write_csv_table",
    "write_curve_files",
    "read_curve_files",
]
