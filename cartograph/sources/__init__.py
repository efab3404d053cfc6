"""Reading and writing tables and JSON record files."""

from cartograph.sources.records import read_records, write_records, write_table
from cartograph.sources.tables import (
    ORDER_COLS,
    MissingInputError,
    newest_files,
    read_latest,
    read_table,
    union_transactions,
)

__all__ = [
    "ORDER_COLS",
    "MissingInputError",
    "newest_files",
    "read_latest",
    "read_records",
    "read_table",
    "union_transactions",
    "write_records",
    "write_table",
]
