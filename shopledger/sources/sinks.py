"""Sinks: bulk table writes and camelCase JSON exports.

Writes replace what they target (a whole folder, or with dynamic partition overwrite only the partitions
present in the data), so re-running a job leaves the same files rather than a second copy.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def camel_case(name: str) -> str:
    """snake_case to camelCase: 'total_sales' -> 'totalSales'."""
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                fmt: str = "parquet", whole: bool = False) -> None:
    """Write ``df`` to ``path``. With ``partition_by`` and mode overwrite only the partitions present in
    ``df`` are replaced, so writing one batch never touches another batch's files, unless ``df`` is the ``whole`` table."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static" if whole else "dynamic")
    writer.save(path)


def store_by_invoice(df: DataFrame, table: str, path: str | None = None, buckets: int = 64, date_col: str | None = None) -> None:
    """Save ``df`` as the catalogue table ``table`` with its rows dealt to ``buckets`` by invoice_id, replacing it.

    Tables with equally many buckets join on invoice_id without a shuffle. With ``date_col`` they are also cut into
    folders by month, so that period reports skip the others. ``path`` is where the files go, if not to the warehouse.
    """
    if date_col:
        df = df.withColumn("month", F.date_format(date_col, "yyyy-MM"))
    # Each task holds whole buckets, so that a bucket is one file in each folder.
    writer = df.repartition(buckets, "invoice_id").write.mode("overwrite").bucketBy(buckets, "invoice_id").sortBy("invoice_id")
    if date_col:
        writer = writer.partitionBy("month").option("partitionOverwriteMode", "static")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch to its own folder of a table partitioned by ``batch_id``, replacing all that was there, so a
    batch without rows leaves none of an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that ``write_batch`` wrote, or None before its first batch. A table that exists but can't be read is
    an error."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where):
        return None
    return spark.read.parquet(path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder, by one listing; none if it doesn't exist."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in files.listStatus(where)] if files.exists(where) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended well."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def _newest_first(spark: SparkSession, path: str, after: int, before: int) -> Iterator[int]:
    ids = (int(n.removeprefix("batch_id=")) for n in folder_names(spark, path) if n.startswith("batch_id="))
    return (i for i in sorted(ids, reverse=True) if after < i < before and is_complete(spark, f"{path}/batch_id={i}"))


def batch_ids(spark: SparkSession, path: str, after: int = -1, before: int = 1 << 62) -> list[int]:
    """The ids between two others of the batches that ``write_batch`` has completed in a table, ascending. Only their
    folders are looked into."""
    return sorted(_newest_first(spark, path, after, before))


def last_batch(spark: SparkSession, path: str, before: int = 1 << 62) -> int | None:
    """The highest id under ``before`` of a completed batch, or None. Older folders are not looked into."""
    return next(_newest_first(spark, path, -1, before), None)


def read_parts(spark: SparkSession, path: str, ids: list[int]) -> DataFrame | None:
    """Some batches of a table that ``write_batch`` wrote, without a look at the others; None for no ids."""
    return spark.read.option("basePath", path).parquet(*[f"{path}/batch_id={i}" for i in ids]) if ids else None


def export_json(df: DataFrame, path: str, partition_by: list[str] | None = None,
                renames: dict[str, str] | None = None) -> None:
    """Export rows as JSON records with camelCase names (partition columns keep their names), replacing the
    earlier export at ``path``. NULL fields are written as JSON nulls."""
    keep = set(partition_by or [])
    cols = [F.col(f"`{c}`").alias(c if c in keep else (renames or {}).get(c, camel_case(c))) for c in df.columns]
    out = df.select(*cols)
    if partition_by:
        # One shuffle by the folder columns so each folder gets few files; adaptive execution splits a folder
        # that holds a large share of the rows and merges small ones.
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite").option("ignoreNullFields", "false").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
