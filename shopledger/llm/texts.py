"""Helpers shared by the corpus operators: texts as bytes, column names that are free, shared-folder tables."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopledger.session import checkpoint_dir

#: What separates words; `bytes.split()` and `bytes.strip()` use the same six characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"


@cache
def _shipped(application: str) -> None:
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='library-')}/{package.name}", "zip", package.parent,
                                  package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def ship_library() -> None:
    """Send this package to the executors, once per application, so that Python tasks can import it there."""
    _shipped(SparkSession.active().sparkContext.applicationId)


def as_bytes(texts: pa.Array, step: int = 256) -> Iterator[bytes]:
    """Each text in UTF-8, a null as an empty one; only ``step`` of them are Python objects at a time."""
    for start in range(0, len(texts), step):
        for text in texts.slice(start, step).cast(pa.binary()).to_pylist():
            yield text or b""


def map_rows(df: DataFrame, columns: list[str], schema: str,
             rows: Callable[[Iterable[tuple]], Iterator[tuple]], size: int = 4096) -> DataFrame:
    """Run ``rows`` over each partition's tuples of ``columns`` (binary for text) and return its tuples.

    Results leave in batches of ``size`` rows, so memory does not grow with a partition.
    """
    ship_library()
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def source() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    yield from zip(*(
                        (c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist()
                        for c in part.columns))

        held: list[tuple] = []
        for row in rows(source()):
            held.append(row)
            if len(held) >= size:
                yield _batch(held, out)
                held = []
        if held:
            yield _batch(held, out)

    return df.select(*columns).mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so (case aside)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def once(value: Column) -> Column:
    """``value`` as a generated column, which the optimizer doesn't copy into each place that uses it."""
    return F.explode(F.array(value))


def with_row_ids(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a name for each row that stays the same whenever it is read, and that column's name.

    Rows read straight from files are named by file and place, which costs nothing; others are stored with numbers.
    """
    row = free_name(df, "row_id")
    if df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        with suppress(AnalysisException):  # not all file formats tell a row's place
            return df.select("*", F.concat_ws("-", F.xxhash64("_metadata.file_path"), "_metadata.row_index").alias(row)), row
    return stored(df.withColumn(row, F.monotonically_increasing_id().cast("string")), "numbered-rows"), row


def without_rows(rows: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``rows`` whose name is not in ``dropped``, which has each name once.

    The list grows with the corpus, so it is never sent whole to every task.
    """
    return rows.join(dropped.select(row).hint("merge"), row, "left_anti")


def stored(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so that no later job repeats its work."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/corpus/{what}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
