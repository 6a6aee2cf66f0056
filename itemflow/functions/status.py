"""Status names and their numeric state codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from itemflow.schema import STATUS_CODES


def status_code(status: Column | str, codes: dict[str, int] = STATUS_CODES) -> Column:
    """State code of a status name, matched exactly; null for any other text or null."""
    status = F.col(status) if isinstance(status, str) else status
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in codes.items()))
    return F.when(status.isNotNull(), F.try_element_at(mapping, status)).cast("int")
