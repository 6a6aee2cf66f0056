"""Column functions: stamps, status codes, generated ids, labels and JSON values."""
from itemflow.functions.json_values import json_field_errors, json_field_text, json_object_ok
from itemflow.functions.labels import item_label
from itemflow.functions.stamps import local_stamp, local_stamp_from_instant
from itemflow.functions.status import status_code

__all__ = [
    "item_label",
    "json_field_errors",
    "json_field_text",
    "json_object_ok",
    "local_stamp",
    "local_stamp_from_instant",
    "status_code",
]
