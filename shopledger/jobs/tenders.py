"""Payment, tender and receivable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import receivables, tenders
from shopledger.sources.tables import Ledger

REPORT_DAY = dt.date(2025, 12, 31)
YEAR_START, YEAR_END = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
MONTH_START, MONTH_END = dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 1)

# DuckDB spellings of the tender vocabularies, over m = lower(trim(payment_mode, ' ')).
_M = "lower(trim(payment_mode, ' '))"
_DASH_MPESA = f"COALESCE({_M} IN ('mpesa', 'm-pesa', 'm pesa'), false)"
_DASH_CREDIT = f"COALESCE({_M} IN ('credit', 'credit customer'), false)"
_FLAGS_SQL = f"""
  NOT ({_DASH_MPESA} OR {_DASH_CREDIT}) AS dashboard_cash, {_DASH_MPESA} AS dashboard_mpesa,
  {_DASH_CREDIT} AS dashboard_credit,
  COALESCE({_M} = 'cash', false) AS strict_cash, COALESCE({_M} = 'mpesa', false) AS strict_mpesa,
  COALESCE({_M} IN ('credit', 'credit customer'), false) AS strict_credit,
  COALESCE({_M} = 'cash', false) AS listed_cash,
  COALESCE({_M} IN ('mpesa', 'm-pesa', 'mobile money', 'mobile payment'), false) AS listed_mpesa,
  COALESCE({_M} IN ('credit', 'credit customer', 'credit card'), false) AS listed_credit,
  COALESCE(contains({_M}, 'cash'), false) AS contains_cash,
  COALESCE(contains({_M}, 'mpesa') OR contains({_M}, 'm-pesa') OR contains({_M}, 'm pesa')
           OR contains({_M}, 'mobile money'), false) AS contains_mpesa,
  COALESCE(contains({_M}, 'credit'), false) AS contains_credit"""


def classify_tenders(spark: SparkSession, folder: str) -> DataFrame:
    """Tender flags of every distinct payment under the four vocabularies."""
    return tenders.classify_tenders(Ledger(spark, folder).payments)


CLASSIFY_TENDERS_SQL = f"""
SELECT payment_id, {_FLAGS_SQL}
FROM (SELECT DISTINCT ON (payment_id) * FROM payments)
"""


def payments_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """December's payments per normalised mode, by invoice date."""
    t = Ledger(spark, folder)
    return tenders.payments_by_mode(t.payments, t.invoices, MONTH_START, MONTH_END)


PAYMENTS_BY_MODE_SQL = """
SELECT lower(trim(p.payment_mode, ' ')) AS payment_mode, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(18,2)) AS total_amount,
       COUNT(*) AS payment_count
FROM payments p
WHERE p.invoice_id IN (SELECT invoice_id FROM invoices
                       WHERE invoice_ts >= TIMESTAMP '2025-12-01' AND invoice_ts < TIMESTAMP '2026-01-01')
GROUP BY 1
"""


def tender_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The year's cash, M-Pesa and credit totals under each vocabulary."""
    t = Ledger(spark, folder)
    return tenders.tender_totals(t.payments, t.invoices, YEAR_START, YEAR_END)


TENDER_TOTALS_SQL = f"""
WITH f AS (
  SELECT COALESCE(amount, 0) AS a, {_FLAGS_SQL}
  FROM payments
  WHERE invoice_id IN (SELECT invoice_id FROM invoices
                       WHERE invoice_ts >= TIMESTAMP '2025-01-01' AND invoice_ts < TIMESTAMP '2026-01-01'))
SELECT 'dashboard' AS policy, CAST(SUM(CASE WHEN dashboard_cash THEN a ELSE 0 END) AS DECIMAL(18,2)) AS cash,
       CAST(SUM(CASE WHEN dashboard_mpesa THEN a ELSE 0 END) AS DECIMAL(18,2)) AS mpesa,
       CAST(SUM(CASE WHEN dashboard_credit THEN a ELSE 0 END) AS DECIMAL(18,2)) AS credit FROM f
UNION ALL
SELECT 'strict', CAST(SUM(CASE WHEN strict_cash THEN a ELSE 0 END) AS DECIMAL(18,2)),
       CAST(SUM(CASE WHEN strict_mpesa THEN a ELSE 0 END) AS DECIMAL(18,2)),
       CAST(SUM(CASE WHEN strict_credit THEN a ELSE 0 END) AS DECIMAL(18,2)) FROM f
UNION ALL
SELECT 'listed', CAST(SUM(CASE WHEN listed_cash THEN a ELSE 0 END) AS DECIMAL(18,2)),
       CAST(SUM(CASE WHEN listed_mpesa THEN a ELSE 0 END) AS DECIMAL(18,2)),
       CAST(SUM(CASE WHEN listed_credit THEN a ELSE 0 END) AS DECIMAL(18,2)) FROM f
UNION ALL
SELECT 'contains', CAST(SUM(CASE WHEN contains_cash THEN a ELSE 0 END) AS DECIMAL(18,2)),
       CAST(SUM(CASE WHEN contains_mpesa THEN a ELSE 0 END) AS DECIMAL(18,2)),
       CAST(SUM(CASE WHEN contains_credit THEN a ELSE 0 END) AS DECIMAL(18,2)) FROM f
"""


def reconcile_tenders(spark: SparkSession, folder: str) -> DataFrame:
    """The year's tendered total against its sales."""
    t = Ledger(spark, folder)
    return tenders.reconcile_tenders(t.invoices, t.payments, YEAR_START, YEAR_END)


RECONCILE_TENDERS_SQL = """
WITH s AS (SELECT COALESCE(SUM(grand_total), 0) AS total_sales FROM invoices
           WHERE invoice_ts >= TIMESTAMP '2025-01-01' AND invoice_ts < TIMESTAMP '2026-01-01'),
     p AS (SELECT COALESCE(SUM(amount), 0) AS tendered_total FROM payments
           WHERE invoice_id IN (SELECT invoice_id FROM invoices
                                WHERE invoice_ts >= TIMESTAMP '2025-01-01' AND invoice_ts < TIMESTAMP '2026-01-01'))
SELECT CAST(total_sales AS DECIMAL(18,2)) AS total_sales, CAST(tendered_total AS DECIMAL(18,2)) AS tendered_total,
       CAST(tendered_total - total_sales AS DECIMAL(18,2)) AS gap, abs(tendered_total - total_sales) > 0.01 AS mismatch
FROM s, p
"""


def daily_tender_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Tendered against sold for every trading day."""
    t = Ledger(spark, folder)
    return tenders.daily_tender_reconciliation(t.invoices, t.payments)


DAILY_TENDER_RECONCILIATION_SQL = """
WITH paid AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY 1),
     d AS (SELECT CAST(i.invoice_ts AS DATE) AS day, COALESCE(SUM(i.grand_total), 0) AS total_sales,
                  COALESCE(SUM(paid.paid), 0) AS tendered_total
           FROM invoices i LEFT JOIN paid ON paid.invoice_id = i.invoice_id
           WHERE i.invoice_ts IS NOT NULL GROUP BY 1)
SELECT day, CAST(total_sales AS DECIMAL(18,2)) AS total_sales, CAST(tendered_total AS DECIMAL(18,2)) AS tendered_total,
       CAST(tendered_total - total_sales AS DECIMAL(18,2)) AS gap, abs(tendered_total - total_sales) > 0.01 AS mismatch
FROM d
"""


def invoice_tenders_today(spark: SparkSession, folder: str) -> DataFrame:
    """The report day's invoices with their cash, M-Pesa and credit payments (listed vocabulary)."""
    t = Ledger(spark, folder)
    return tenders.invoice_tenders(t.invoices, t.payments, REPORT_DAY, "listed")


def unpaid_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Every under-paid invoice with paid, outstanding, status and modes."""
    t = Ledger(spark, folder)
    return receivables.unpaid_invoices(t.invoices, t.payments)


UNPAID_INVOICES_SQL = """
WITH p AS (SELECT invoice_id, SUM(amount) AS paid,
                  string_agg(payment_mode, ', ' ORDER BY payment_id) AS modes
           FROM payments GROUP BY 1),
     j AS (SELECT i.*, COALESCE(p.paid, 0) AS paid0, p.modes FROM invoices i LEFT JOIN p ON p.invoice_id = i.invoice_id
           WHERE i.grand_total IS NOT NULL)
SELECT invoice_id, invoice_no, invoice_ts, customer_name, grand_total, CAST(paid0 AS DECIMAL(18,2)) AS paid,
       CAST(grand_total - paid0 AS DECIMAL(18,2)) AS outstanding,
       CASE WHEN paid0 = 0 THEN 'Not Paid' ELSE 'Partially Paid' END AS status, modes AS payment_modes
FROM j WHERE grand_total > paid0
ORDER BY invoice_ts DESC NULLS LAST, invoice_id DESC
"""


def receivables_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding balances per customer."""
    t = Ledger(spark, folder)
    return receivables.receivables_by_customer(t.invoices, t.payments)


RECEIVABLES_BY_CUSTOMER_SQL = """
WITH p AS (SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY 1),
     j AS (SELECT i.customer_id, i.invoice_ts, i.grand_total, COALESCE(p.paid, 0) AS paid0
           FROM invoices i LEFT JOIN p ON p.invoice_id = i.invoice_id WHERE i.grand_total IS NOT NULL)
SELECT customer_id, COUNT(*) AS unpaid_invoices, CAST(SUM(grand_total - paid0) AS DECIMAL(18,2)) AS total_outstanding,
       MIN(invoice_ts) AS oldest_invoice_ts
FROM j WHERE grand_total > paid0 GROUP BY 1
"""
