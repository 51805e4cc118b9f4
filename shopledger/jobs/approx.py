"""Approximate aggregates and the December demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import approx, forecast
from shopledger.sources.tables import Ledger


def invoice_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile invoice totals per month."""
    return approx.invoice_total_quantiles(Ledger(spark, folder).invoices)


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct registered customers buying each day."""
    return approx.daily_distinct_customers(Ledger(spark, folder).invoices)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least one percent of all invoice lines, with their share."""
    return approx.heavy_hitters(Ledger(spark, folder).invoice_lines, 0.01)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """December 2025 daily quantity forecast for the 100 busiest products of September to November."""
    t = Ledger(spark, folder)
    return forecast.demand_forecast(t.invoice_lines, t.invoices, dt.date(2025, 9, 1), dt.date(2025, 11, 30),
                                    dt.date(2025, 12, 1), dt.date(2025, 12, 31), products=100)
