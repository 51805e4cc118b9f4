"""Combining one-row aggregates into one report row.

Each aggregate becomes a scalar subquery (Spark runs them as separate small jobs and inlines their values), so
a report of several figures from different tables needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_struct(one_row: DataFrame) -> Column:
    """A one-row DataFrame as a struct-valued scalar subquery."""
    return one_row.select(F.struct(*one_row.columns)).scalar()


def one_row(*frames: DataFrame) -> DataFrame:
    """One row holding every column of the given one-row DataFrames, in order."""
    spark = frames[0].sparkSession
    structs = [scalar_struct(f).alias(f"__s{i}") for i, f in enumerate(frames)]
    return spark.range(1).select(*structs).select(*[f"__s{i}.*" for i in range(len(frames))])
