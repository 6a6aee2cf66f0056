"""Running a stream batch by batch with replay-safe outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
):
    """Run ``handle`` on each micro-batch with progress kept in ``checkpoint``.

    With ``available_now`` the call processes everything that has arrived and
    returns; otherwise it returns the running query.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
