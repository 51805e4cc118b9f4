"""Approximate and sketch-style aggregates: monthly invoice-total quantiles, daily distinct customers and the
products that dominate the lines.

Quantiles and distinct counts use Spark's mergeable sketches (percentile_approx's quantile summaries and
HyperLogLog++), which combine per partition before the shuffle, so their cost does not depend on how many rows
a month or day holds. Heavy hitters are counted exactly: a grouped count with map-side combining already sends
only one partial row per product per task, which is as cheap as merging a frequency sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import MONEY

QUANTILES = (0.5, 0.9, 0.99)


def invoice_total_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact invoice count and approximate p50, p90 and p99 of grand_total (rank error about
    count / accuracy)."""
    rows = invoices.where(F.col("invoice_ts").isNotNull() & F.col("grand_total").isNotNull())
    agg = rows.groupBy(F.trunc(F.to_date("invoice_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.percentile_approx("grand_total", list(QUANTILES), accuracy).alias("q"))
    return agg.select("month", "invoice_count", *[F.col("q")[i].cast(MONEY).alias(n)
                                                  for i, n in enumerate(("p50", "p90", "p99"))])


def daily_distinct_customers(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact count of registered customers' invoices (walk-in 0 and NULL excluded) and an estimate of
    the distinct customers (relative standard deviation ``rsd``)."""
    rows = invoices.where(F.col("invoice_ts").isNotNull() & F.col("customer_id").isNotNull()
                          & (F.col("customer_id") != 0))
    return rows.groupBy(F.to_date("invoice_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"))


def heavy_hitters(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all line rows (repeats included), with their share."""
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.select("product_id", (F.col("n") / total).cast("double").alias("share_estimate"))
            .where(F.col("share_estimate") >= min_share))
