"""What the shop owes its suppliers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import payables
from shopledger.sources.tables import table_path

REPORT_DAY = dt.date(2025, 12, 31)


def supplier_payables(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts due to each supplier on the report day, by the age of the bills."""
    bills, paid = (spark.read.parquet(table_path(folder, t)) for t in ("purchases", "supplier_payments"))
    return payables.supplier_payables(bills, paid, REPORT_DAY)
