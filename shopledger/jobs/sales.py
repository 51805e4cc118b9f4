"""Sales report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import facts
from shopledger.operators import sales as ops
from shopledger.sources.tables import Ledger

# The reporting day the shop's reports are pinned to, and "now" on that day.
REPORT_DAY = dt.date(2025, 12, 31)
REPORT_NOW = dt.datetime(2025, 12, 31, 18, 0, 0)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """December's ten best sellers (2025-12-01 00:00 through midnight of 2025-12-31)."""
    t = Ledger(spark, folder)
    return ops.top_products(t.invoices, t.invoice_lines, t.products, dt.datetime(2025, 12, 1),
                            dt.datetime(2025, 12, 31), limit=10)


TOP_PRODUCTS_SQL = """
WITH per AS (
  SELECT l.product_id, COALESCE(SUM(l.qty), 0) AS total_qty, COALESCE(SUM(l.total_amount), 0) AS total_revenue,
         COUNT(DISTINCT l.invoice_id) AS invoice_count
  FROM invoice_lines l JOIN invoices i ON l.invoice_id = i.invoice_id
  WHERE i.invoice_ts >= TIMESTAMP '2025-12-01 00:00:00' AND i.invoice_ts <= TIMESTAMP '2025-12-31 00:00:00'
  GROUP BY l.product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY per.total_revenue DESC, per.product_id) AS INTEGER) AS rank,
       per.product_id, COALESCE(p.product_name, 'Unknown') AS product_name,
       COALESCE(p.product_code, 'N/A') AS product_code, COALESCE(p.category, 'Uncategorized') AS category,
       CAST(per.total_qty AS DECIMAL(18,3)) AS total_qty, CAST(per.total_revenue AS DECIMAL(18,2)) AS total_revenue,
       CAST(per.invoice_count AS BIGINT) AS invoice_count
FROM per JOIN products p ON p.product_id = per.product_id
ORDER BY per.total_revenue DESC, per.product_id
LIMIT 10
"""


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales of the 30 days before the report time, ascending by date."""
    return ops.sales_trend(Ledger(spark, folder).invoices, REPORT_NOW, days=30)


SALES_TREND_SQL = """
SELECT CAST(invoice_ts AS DATE) AS sale_date, CAST(COALESCE(SUM(grand_total), 0) AS DECIMAL(18,2)) AS total_sales,
       COUNT(*) AS transactions, CAST(COALESCE(SUM(discount), 0) AS DECIMAL(18,2)) AS total_discount
FROM invoices WHERE invoice_ts >= TIMESTAMP '2025-12-01 18:00:00'
GROUP BY 1 ORDER BY 1
"""


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice statistics of the report day."""
    return ops.daily_stats(Ledger(spark, folder).invoices, REPORT_DAY)


DAILY_STATS_SQL = """
SELECT COUNT(*) AS invoice_count, CAST(COALESCE(SUM(grand_total), 0) AS DECIMAL(18,2)) AS total_sales,
       CAST(COALESCE(SUM(discount), 0) AS DECIMAL(18,2)) AS total_discount,
       CAST(COALESCE(CAST(sign(SUM(grand_total)) * ((2 * abs(CAST(SUM(grand_total) * 100 AS HUGEINT)) * 10000
                 + COUNT(grand_total)) // (2 * COUNT(grand_total))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)),
                 0) AS DECIMAL(18,6)) AS average_sale,
       CAST(COALESCE(MIN(grand_total), 0) AS DECIMAL(18,2)) AS min_sale,
       CAST(COALESCE(MAX(grand_total), 0) AS DECIMAL(18,2)) AS max_sale
FROM invoices
WHERE invoice_ts >= TIMESTAMP '2025-12-31 00:00:00' AND invoice_ts < TIMESTAMP '2026-01-01 00:00:00'
"""


def salesman_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per salesperson per day over the whole ledger."""
    return ops.salesman_daily_sales(Ledger(spark, folder).invoices)


SALESMAN_DAILY_SALES_SQL = """
SELECT salesman_id, CAST(invoice_ts AS DATE) AS day, CAST(COALESCE(SUM(grand_total), 0) AS DECIMAL(18,2)) AS total_sales,
       COUNT(*) AS invoice_count, CAST(COALESCE(SUM(discount), 0) AS DECIMAL(18,2)) AS total_discount
FROM invoices WHERE invoice_ts IS NOT NULL GROUP BY 1, 2
"""


def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity, revenue and line count per product per day over the whole ledger."""
    t = Ledger(spark, folder)
    return ops.product_daily_sales(t.invoice_lines, t.invoices)


PRODUCT_DAILY_SALES_SQL = """
SELECT l.product_id, CAST(i.invoice_ts AS DATE) AS day, CAST(COALESCE(SUM(l.qty), 0) AS DECIMAL(18,3)) AS qty,
       CAST(COALESCE(SUM(l.total_amount), 0) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS line_count
FROM invoice_lines l JOIN invoices i ON l.invoice_id = i.invoice_id
WHERE l.product_id IS NOT NULL AND i.invoice_ts IS NOT NULL
GROUP BY 1, 2
"""


def category_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, quantity and invoices per merged product category."""
    t = Ledger(spark, folder)
    return ops.category_monthly_sales(t.invoice_lines, t.invoices, t.products)


CATEGORY_MONTHLY_SALES_SQL = r"""
WITH cats AS (
  SELECT product_id,
         lower(regexp_replace(category, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS k
  FROM products)
SELECT CASE WHEN COALESCE(c.k, '') = '' THEN 'uncategorized' ELSE c.k END AS category_key,
       CAST(date_trunc('month', i.invoice_ts) AS DATE) AS month,
       CAST(COALESCE(SUM(l.total_amount), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE(SUM(l.qty), 0) AS DECIMAL(18,3)) AS qty, COUNT(DISTINCT l.invoice_id) AS invoice_count
FROM invoice_lines l JOIN invoices i ON l.invoice_id = i.invoice_id JOIN cats c ON c.product_id = l.product_id
WHERE i.invoice_ts IS NOT NULL
GROUP BY 1, 2
"""


def monthly_vat(spark: SparkSession, folder: str) -> DataFrame:
    """Taxable amount and VAT per month and rate, for the tax return."""
    t = Ledger(spark, folder)
    return facts.monthly_vat(t.invoice_lines, t.invoices)


MONTHLY_VAT_SQL = r"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM invoice_lines),
     i AS (SELECT invoice_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
                  lower(regexp_replace(tax_type, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS tax FROM invoices)
SELECT month, vat_pct,
       SUM(COALESCE(total_amount, 0) - CASE WHEN tax = 'exclusive' THEN 0 ELSE COALESCE(vat, 0) END) AS taxable_amount,
       SUM(COALESCE(vat, 0)) AS vat, COUNT(*) AS line_count,
       COUNT(*) FILTER (vat_pct > 0 AND vat IS NULL) AS lines_without_vat
FROM l JOIN i USING (invoice_id) GROUP BY 1, 2
"""
