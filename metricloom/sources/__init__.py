"""Reading input tables and writing result tables."""

from metricloom.sources.tables import read_table
from metricloom.sources.files import (
    load_catalog,
    read_latest_run,
    scan_csv,
    scan_csv_headerless,
    scan_zipped_csv,
    sink_csv,
    write_run,
)

__all__ = [
    "read_table",
    "load_catalog",
    "read_latest_run",
    "scan_csv",
    "scan_csv_headerless",
    "scan_zipped_csv",
    "sink_csv",
    "write_run",
]
