"""Ledger integrity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import quality
from shopledger.sources.tables import Ledger


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines naming a missing invoice or product."""
    t = Ledger(spark, folder)
    return quality.orphan_lines(t.invoice_lines, t.invoices, t.products)


ORPHAN_LINES_SQL = """
SELECT line_id, invoice_id, product_id,
       invoice_id NOT IN (SELECT invoice_id FROM invoices) AS missing_invoice,
       COALESCE(product_id NOT IN (SELECT product_id FROM products), false) AS missing_product
FROM (SELECT DISTINCT ON (line_id) * FROM invoice_lines)
WHERE invoice_id NOT IN (SELECT invoice_id FROM invoices)
   OR COALESCE(product_id NOT IN (SELECT product_id FROM products), false)
"""


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments against invoices that do not exist."""
    t = Ledger(spark, folder)
    return quality.orphan_payments(t.payments, t.invoices)


ORPHAN_PAYMENTS_SQL = """
SELECT payment_id, invoice_id, payment_mode, amount, payment_ts
FROM (SELECT DISTINCT ON (payment_id) * FROM payments)
WHERE invoice_id NOT IN (SELECT invoice_id FROM invoices)
"""


def duplicate_invoice_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt numbers used by more than one invoice."""
    return quality.duplicate_invoice_numbers(Ledger(spark, folder).invoices)


DUPLICATE_INVOICE_NUMBERS_SQL = """
SELECT rtrim(lower(invoice_no), ' ') AS number_key, COUNT(*) AS invoice_count, list(invoice_id ORDER BY invoice_id) AS invoice_ids
FROM invoices WHERE invoice_no IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""
