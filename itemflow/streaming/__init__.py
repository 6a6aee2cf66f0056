"""Structured Streaming jobs: patches, lookups, create bodies and bulk loads as they arrive.

Every stream runs ``foreachBatch`` with a checkpoint, so a stopped job
resumes where it left off. A batch may run again after a failure, so each
sink is written so that a replay changes nothing: keyed outputs skip keys
already written, and change logs are folded by an idempotent ``max_by``.
"""

from itemflow.streaming.bodies import fold_body_log, stream_asset_bodies
from itemflow.streaming.bulk import flagged_requests, fold_put_log, logged_puts, stream_bulk_loads
from itemflow.streaming.lookups import stream_key_lookups
from itemflow.streaming.patches import fold_patch_log, stream_patch_outcomes, stream_status_patches

__all__ = [
    "flagged_requests",
    "fold_body_log",
    "fold_patch_log",
    "fold_put_log",
    "logged_puts",
    "stream_asset_bodies",
    "stream_bulk_loads",
    "stream_key_lookups",
    "stream_patch_outcomes",
    "stream_status_patches",
]
