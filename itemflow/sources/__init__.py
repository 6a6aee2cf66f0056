"""Readers: the stored snapshot, the request tables and bulk-load documents."""

from itemflow.sources.bulk import PUT_TABLE, read_load_files, read_load_stream, read_put_requests
from itemflow.sources.tables import read_stream_table, read_table, scan_items

__all__ = [
    "PUT_TABLE",
    "read_load_files",
    "read_load_stream",
    "read_stream_table",
    "read_table",
    "scan_items",
]
