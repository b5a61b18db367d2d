"""Starting a streaming write either as a catch-up run or as a running query."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, trigger_interval: str | None, path: str | None = None) -> StreamingQuery | None:
    """Start ``writer``, writing to ``path`` when the sink needs one.

    Without ``trigger_interval`` the query processes everything that has
    landed, in batches, and returns None once done (for scheduled runs).
    With an interval such as ``"1 minute"`` it keeps running on that
    schedule and the running query is returned.
    """
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger_interval)
    query = writer.start(path) if path is not None else writer.start()
    if trigger_interval is None:
        query.awaitTermination()
        return None
    return query
