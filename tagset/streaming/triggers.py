"""How a stream is driven."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def apply_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    """``available_now``: process what has arrived, then stop (scheduled runs).
    Otherwise run continuously, one micro-batch per ``interval`` if given."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer
