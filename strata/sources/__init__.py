"""Sources and sinks: raw landing tables, CSV, stored tables and catalog names."""

from strata.sources.readers import read_csv, read_path, read_source, read_table, source_path
from strata.sources.schemas import GOLD, SOURCES
from strata.sources.workspace import fresh_folder, storage_root
from strata.sources.writers import (
    BRONZE_ROWS_PER_FILE,
    GOLD_ROWS_PER_FILE,
    SILVER_ROWS_PER_FILE,
    refuse_overlap,
    write_csv,
    write_path,
    write_table,
)

__all__ = [
    "BRONZE_ROWS_PER_FILE",
    "GOLD",
    "GOLD_ROWS_PER_FILE",
    "SILVER_ROWS_PER_FILE",
    "SOURCES",
    "fresh_folder",
    "read_csv",
    "read_path",
    "read_source",
    "read_table",
    "refuse_overlap",
    "source_path",
    "storage_root",
    "write_csv",
    "write_path",
    "write_table",
]
