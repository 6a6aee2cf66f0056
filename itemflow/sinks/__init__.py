"""Writers: keyed snapshots, quarantine folders and JSON documents."""

from itemflow.sinks.json import to_json_pages, to_json_records, write_json_records

__all__ = ["to_json_pages", "to_json_records", "write_json_records"]
