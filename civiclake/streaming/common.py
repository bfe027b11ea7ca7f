"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from civiclake.sinks.versions import write_version


def snapshot_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that records each batch's full result as the newest version.

    Used with complete output mode for results whose size is bounded by
    their keys (months, outcome classes); a batch replayed after a failure
    writes the same rows again as a newer version, so the output is never
    double counted.  Read the result with ``sinks.versions.read_latest``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out_dir, batch_id=batch_id)
    return write


def start_stream(writer, checkpoint_dir: str, every: str | None = None):
    """Start a stream from its checkpoint.

    By default it processes everything available now and stops (a scheduled
    run).  With ``every`` (for example ``"1 minute"``) it keeps running,
    starting a micro-batch at that interval, and the running query is
    returned for the caller to stop.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
