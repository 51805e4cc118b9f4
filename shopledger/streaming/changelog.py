"""An idempotent changelog sink for streaming aggregates.

A streaming aggregate in update mode emits, per micro-batch, the groups whose value changed. Each micro-batch
is written to its own ``batch_id=<n>`` folder with overwrite, so a micro-batch replayed after a failure
replaces its own output and nothing is counted twice. The current table is the latest row per key, found with
a combining aggregate (``max_by``), which stays parallel however hot a key is. Every so many micro-batches that table is
written as a snapshot, beside the changelog; readers take the latest one and the micro-batches after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.sources.sinks import batch_ids, last_batch, read_parts, write_batch


def changelog_writer(path: str, keys: list[str], compact_every: int = 20) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's changed rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if (batch_id + 1) % compact_every == 0:
            write_batch(_current(batch.sparkSession, path, keys, batch_id), f"{path}-snapshots", batch_id)

    return write


def _current(spark: SparkSession, path: str, keys: list[str], upto: int) -> DataFrame | None:
    """Each key's row from the highest batch id, ``upto`` at most; None before the first batch."""
    last = last_batch(spark, f"{path}-snapshots", upto)
    parts = [read_parts(spark, f"{path}-snapshots", [] if last is None else [last]),
             read_parts(spark, path, batch_ids(spark, path, -1 if last is None else last, upto + 1))]
    rows = [p for p in parts if p is not None]
    if not rows:
        return None
    log = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The current value of every key; no rows before the first batch."""
    rows = _current(spark, path, keys, 1 << 62)
    if rows is None:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return rows
