"""Joins that keep a hot key off a single task, and large tables off the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffled_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the input, by shuffling both.

    Spark estimates a few columns of a file or checkpoint by their compressed size. By that it would collect millions of
    keys on the driver and send them whole to every task.
    """
    return left.join(right.hint("merge"), on, how)


def spread_join(facts: DataFrame, dimension: DataFrame, key: str | list[str], by: str, parts: int = 16,
                how: str = "inner") -> DataFrame:
    """Join on ``key``, where some keys may hold a large share of ``facts``.

    Rows of a key are dealt by ``by`` to ``parts`` tasks, each with its own copy of the narrow ``dimension`` row. Spark's
    size estimate does not count the copies, so it would send a large dimension whole to every task; both sides are
    shuffled instead.
    """
    part, keys = "__part", [key] if isinstance(key, str) else key
    return facts.withColumn(part, F.pmod(F.xxhash64(by), F.lit(parts)).cast("int")).join(
        dimension.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge"), [*keys, part], how).drop(part)
