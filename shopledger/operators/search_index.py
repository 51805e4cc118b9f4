"""An index of three-letter pieces, so that searching invoices reads only the parts that may hold a match.

Invoices are stored in blocks of neighbouring ids, and for each piece of text the index names the blocks that have it.
A search term is cut into pieces too. Only blocks that have all of them are read, and there each invoice is compared as in
a search without an index, so the results are the same.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.listings import SUMMARY_COLUMNS, search_invoices

SEARCHED = ("invoice_no", "customer_name", "salesman_name")
PIECE = 3


def _pieces(text: Column) -> Column:
    """The different pieces of a text, in lower case; none for a text shorter than a piece."""
    text = F.lower(text)
    return F.array_distinct(F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
                                                 lambda i: F.substring(text, i, PIECE)), lambda p: F.char_length(p) == PIECE))


def build_search_index(invoices: DataFrame, path: str, block_ids: int = 100_000) -> None:
    """Write the searchable copy of ``invoices`` (their summary columns) and its index to ``path``, replacing both.

    A block covers ``block_ids`` neighbouring invoice ids. The index holds a piece once for each block.
    """
    blocks = invoices.select(*SUMMARY_COLUMNS, F.floor(F.col("invoice_id") / block_ids).alias("block"))
    blocks.repartition("block").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "block").parquet(f"{path}/invoices")
    pieces = blocks.select("block", F.explode(F.array(*SEARCHED)).alias("text")).where("text IS NOT NULL").distinct()
    pieces.select("block", F.explode(_pieces(F.col("text"))).alias("piece")).distinct().repartitionByRange(
        "piece").sortWithinPartitions("piece").write.mode("overwrite").parquet(f"{path}/pieces")


def search_with_index(spark: SparkSession, path: str, term: str) -> DataFrame:
    """What ``search_invoices`` finds for ``term``, read from the blocks that have all its pieces.

    '%' and '_' are wildcards, which end a piece. A term without any piece of three letters reads all blocks. The numbers
    of the chosen blocks reach the driver, never invoices.
    """
    invoices = spark.read.parquet(f"{path}/invoices")
    if term and (runs := [r for r in re.split("[%_]", term) if len(r) >= PIECE]):
        wanted = spark.createDataFrame([(r,) for r in runs], "run string").select(
            F.explode(_pieces(F.col("run"))).alias("piece")).distinct()
        wanted = [r.piece for r in wanted.collect()]
        found = spark.read.parquet(f"{path}/pieces").where(F.col("piece").isin(wanted)).groupBy("block").count().where(
            F.col("count") == len(wanted))
        invoices = invoices.where(F.col("block").isin([r.block for r in found.collect()]))
    return search_invoices(invoices, term)
