"""Short text label of an asset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_label(item_id: Column | str = "item_id", name: Column | str = "name") -> Column:
    """``item_id:<key>, name:<name>`` with both values as stored; a null prints as ``None``."""
    item_id = F.col(item_id) if isinstance(item_id, str) else item_id
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(
        F.lit("item_id:"),
        F.coalesce(item_id, F.lit("None")),
        F.lit(", name:"),
        F.coalesce(name, F.lit("None")),
    )
