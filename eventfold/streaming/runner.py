"""Running jobs continuously: checkpointed streaming queries.

Every query gets its own checkpoint folder (two queries must never share
one) under the session's checkpoint folder unless a location is given.
A stopped query resumes from its checkpoint without losing or repeating
output; to replay from the start, use a new checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventfold.session import stream_checkpoint

#: Tasks that may share the records of one key.
KEY_PARTS = 32


def start(df: DataFrame, name: str, *, sink: str = "parquet", path: str | None = None,
          checkpoint: str | None = None, output_mode: str = "append", trigger: dict | None = None,
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          options: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``df`` as a named streaming query with its own checkpoint.

    ``sink`` is any Spark sink format (``parquet``, ``console``, ``memory``,
    ``kafka``...); ``foreach_batch`` hands each micro-batch to a function
    instead.  ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"availableNow": True}`` or ``{"processingTime": "10 seconds"}``.
    """
    ckpt = checkpoint or stream_checkpoint(df.sparkSession, name)
    w = df.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", ckpt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if trigger:
        w = w.trigger(**trigger)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    w = w.format(sink)
    return w.start(path) if path else w.start()


def process(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
            by: list[str] | None = None, spread: list[str] | None = None) -> DataFrame:
    """Apply a caller's function to a (possibly re-keyed) stream of records.

    ``fn`` receives an iterator of pandas batches and yields batches of
    ``schema``.  With ``by``, records are first re-partitioned by those
    columns so one key's records reach the same function instance; batches
    stay Arrow-sized, so a busy key never becomes one in-memory group.
    A function that treats records alone can name ``spread`` columns, by
    which each key's records are dealt over ``KEY_PARTS`` parts.
    """
    parts = [F.pmod(F.xxhash64(*spread), F.lit(KEY_PARTS))] if spread else []
    src = df.repartition(*by, *parts) if by else df
    return src.mapInPandas(fn, schema)


def consume(df: DataFrame, handler: Callable[[DataFrame, int], None], name: str, **kwargs) -> StreamingQuery:
    """Hand every micro-batch to ``handler(batch_df, batch_id)``."""
    return start(df, name, foreach_batch=handler, **kwargs)


__all__ = ["start", "process", "consume"]
