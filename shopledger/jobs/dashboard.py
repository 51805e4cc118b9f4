"""Dashboard jobs: the day's dashboard, the year's stricter report, today's summaries, the stored day summary,
the daily KPI backfill and the profit comparison."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import profit
from shopledger.plans import dashboard
from shopledger.sources.sinks import export_json
from shopledger.session import cut_lineage, output_dir
from shopledger.sources.tables import Ledger

REPORT_DAY = dt.date(2025, 12, 31)
YEAR_START, YEAR_END = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)


def _optional(t: Ledger, name: str):
    return t.table(name) if t.has(name) else None


def dashboard_stats(spark: SparkSession, folder: str, export_to: str | None = None) -> DataFrame:
    """The report day's dashboard; the row is also exported as one camelCase JSON record."""
    t = Ledger(spark, folder)
    row = cut_lineage(dashboard.dashboard_stats(t.invoices, t.payments, t.invoice_lines, _optional(t, "stock_lots"),
                                                t.products, _optional(t, "sales_returns"), REPORT_DAY))
    export_json(row, export_to or output_dir(spark, "dashboard_stats"))
    return row


_DAY = "invoice_ts >= TIMESTAMP '2025-12-31' AND invoice_ts < TIMESTAMP '2026-01-01'"
_YEAR = "invoice_ts >= TIMESTAMP '2025-01-01' AND invoice_ts < TIMESTAMP '2026-01-01'"
_MEAN_COST = """
  SELECT product_id, CAST(CAST((2 * CAST(SUM(purchase_rate) * 100 AS HUGEINT) * 10000 + COUNT(*)) // (2 * COUNT(*))
                       AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS c
  FROM stock_lots WHERE purchase_rate > 0 GROUP BY 1"""

DASHBOARD_STATS_SQL = f"""
WITH inv AS (SELECT * FROM invoices WHERE {_DAY}),
     t AS (SELECT COALESCE(SUM(grand_total), 0) AS total_sales, COUNT(*) AS total_invoices,
                  COALESCE(SUM(discount), 0) AS total_discount FROM inv),
     pm AS (SELECT lower(trim(payment_mode, ' ')) AS m, COALESCE(amount, 0) AS a FROM payments
            WHERE invoice_id IN (SELECT invoice_id FROM inv)),
     tn AS (SELECT COALESCE(SUM(CASE WHEN m IN ('mpesa', 'm-pesa', 'm pesa') THEN a ELSE 0 END), 0) AS mpesa,
                   COALESCE(SUM(CASE WHEN m IN ('credit', 'credit customer') THEN a ELSE 0 END), 0) AS credit,
                   COALESCE(SUM(CASE WHEN m IN ('mpesa', 'm-pesa', 'm pesa', 'credit', 'credit customer') THEN 0
                                     ELSE a END), 0) AS cash FROM pm),
     r AS (SELECT COALESCE(SUM(grand_total), 0) AS returns FROM sales_returns
           WHERE return_ts >= TIMESTAMP '2025-12-31' AND return_ts < TIMESTAMP '2026-01-01'),
     c AS ({_MEAN_COST}),
     pr AS (SELECT COALESCE(SUM(l.total_amount - l.qty * COALESCE(c.c, 0)), 0) AS profit
            FROM invoice_lines l LEFT JOIN c ON c.product_id = l.product_id
            WHERE l.invoice_id IN (SELECT invoice_id FROM inv)),
     s AS (SELECT product_id, COALESCE(SUM(qty), 0) AS on_hand FROM stock_lots GROUP BY 1),
     lo AS (SELECT COUNT(*) AS low_stock_count FROM products p LEFT JOIN s ON s.product_id = p.product_id
            WHERE p.reorder_point > 0 AND COALESCE(s.on_hand, 0) <= p.reorder_point)
SELECT CAST(total_sales AS DECIMAL(18,2)) AS total_sales, total_invoices,
       CAST(total_discount AS DECIMAL(18,2)) AS total_discount, CAST(cash AS DECIMAL(18,2)) AS cash,
       CAST(mpesa AS DECIMAL(18,2)) AS mpesa, CAST(credit AS DECIMAL(18,2)) AS credit,
       CAST(cash + mpesa + credit - total_sales AS DECIMAL(18,2)) AS tender_gap,
       abs(cash + mpesa + credit - total_sales) <= 0.01 AS tenders_match, CAST(returns AS DECIMAL(18,2)) AS returns,
       CAST(profit AS DECIMAL(18,2)) AS profit, 'average_cost' AS profit_method,
       (SELECT COUNT(*) FROM products) AS product_count, low_stock_count,
       CAST(total_sales - total_discount - returns AS DECIMAL(18,2)) AS net_sales
FROM t, tn, r, pr, lo
"""


def period_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The year's report under the stricter rules."""
    t = Ledger(spark, folder)
    return dashboard.period_stats(t.invoices, t.payments, t.invoice_lines, _optional(t, "stock_lots"), t.products,
                                  _optional(t, "sales_returns"), YEAR_START, YEAR_END)


PERIOD_STATS_SQL = f"""
WITH inv AS (SELECT * FROM invoices WHERE {_YEAR}),
     t AS (SELECT COALESCE(SUM(grand_total), 0) AS total_sales, COUNT(*) AS total_invoices,
                  COALESCE(SUM(discount), 0) AS total_discount FROM inv),
     pm AS (SELECT lower(trim(payment_mode, ' ')) AS m, COALESCE(amount, 0) AS a FROM payments
            WHERE invoice_id IN (SELECT invoice_id FROM inv)),
     tn AS (SELECT COALESCE(SUM(CASE WHEN m = 'cash' THEN a ELSE 0 END), 0) AS cash,
                   COALESCE(SUM(CASE WHEN m = 'mpesa' THEN a ELSE 0 END), 0) AS mpesa,
                   COALESCE(SUM(CASE WHEN m IN ('credit', 'credit customer') THEN a ELSE 0 END), 0) AS credit FROM pm),
     r AS (SELECT COALESCE(SUM(grand_total), 0) AS returns FROM sales_returns
           WHERE return_ts >= TIMESTAMP '2025-01-01' AND return_ts < TIMESTAMP '2026-01-01'),
     pr AS (SELECT COALESCE(SUM(l.total_amount - l.qty * k.purchase_rate), 0) AS profit
            FROM invoice_lines l JOIN stock_lots k ON k.product_id = l.product_id
            WHERE l.invoice_id IN (SELECT invoice_id FROM inv)),
     lo AS (SELECT COUNT(*) AS low_stock_count FROM stock_lots l JOIN products p ON p.product_id = l.product_id
            WHERE p.reorder_point > 0 AND l.qty IS NOT NULL AND l.qty <= p.reorder_point)
SELECT CAST(total_sales AS DECIMAL(18,2)) AS total_sales, total_invoices,
       CAST(total_discount AS DECIMAL(18,2)) AS total_discount, CAST(cash AS DECIMAL(18,2)) AS cash,
       CAST(mpesa AS DECIMAL(18,2)) AS mpesa, CAST(credit AS DECIMAL(18,2)) AS credit,
       CAST(cash + mpesa + credit - total_sales AS DECIMAL(18,2)) AS tender_gap,
       abs(cash + mpesa + credit - total_sales) <= 0.01 AS tenders_match, CAST(returns AS DECIMAL(18,2)) AS returns,
       CAST(profit AS DECIMAL(18,2)) AS profit, 'lot_cost' AS profit_method,
       (SELECT COUNT(*) FROM products) AS product_count, low_stock_count,
       CAST(total_sales - total_discount - returns AS DECIMAL(18,2)) AS net_sales
FROM t, tn, r, pr, lo
"""


def today_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The report day's summary counted once per invoice."""
    t = Ledger(spark, folder)
    return dashboard.today_summary(t.invoices, t.payments, t.invoice_lines, t.stock_lots,
                                   _optional(t, "sales_returns"), REPORT_DAY)


_CONTAINS_TENDERS = """
  COALESCE(SUM(CASE WHEN contains(m, 'cash') THEN a ELSE 0 END), 0) AS cash,
  COALESCE(SUM(CASE WHEN contains(m, 'mpesa') OR contains(m, 'm-pesa') OR contains(m, 'm pesa')
                         OR contains(m, 'mobile money') THEN a ELSE 0 END), 0) AS mpesa,
  COALESCE(SUM(CASE WHEN contains(m, 'credit') THEN a ELSE 0 END), 0) AS credit"""

TODAY_SUMMARY_SQL = f"""
WITH inv AS (SELECT * FROM invoices WHERE {_DAY}),
     t AS (SELECT COALESCE(SUM(grand_total), 0) AS sales, COUNT(*) AS transactions,
                  COALESCE(SUM(discount), 0) AS discount FROM inv),
     pm AS (SELECT lower(trim(payment_mode, ' ')) AS m, COALESCE(amount, 0) AS a FROM payments
            WHERE invoice_id IN (SELECT invoice_id FROM inv)),
     tn AS (SELECT {_CONTAINS_TENDERS} FROM pm),
     r AS (SELECT COALESCE(SUM(grand_total), 0) AS returns FROM sales_returns
           WHERE return_ts >= TIMESTAMP '2025-12-31' AND return_ts < TIMESTAMP '2026-01-01'),
     c AS ({_MEAN_COST}),
     pr AS (SELECT COALESCE(SUM(l.total_amount - l.qty * COALESCE(c.c, 0)), 0) AS profit
            FROM invoice_lines l LEFT JOIN c ON c.product_id = l.product_id
            WHERE l.invoice_id IN (SELECT invoice_id FROM inv))
SELECT CAST(sales AS DECIMAL(18,2)) AS sales, CAST(cash AS DECIMAL(18,2)) AS cash, CAST(mpesa AS DECIMAL(18,2)) AS mpesa,
       CAST(credit AS DECIMAL(18,2)) AS credit, CAST(profit AS DECIMAL(18,2)) AS profit, transactions,
       CAST(discount AS DECIMAL(18,2)) AS discount, CAST(returns AS DECIMAL(18,2)) AS returns,
       CAST(sales - discount - returns AS DECIMAL(18,2)) AS net_sales
FROM t, tn, r, pr
"""


def today_summary_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The report day's summary reproducing the original report's repeated counting."""
    t = Ledger(spark, folder)
    return dashboard.today_summary_as_written(t.invoices, t.payments, t.invoice_lines, t.stock_lots,
                                              _optional(t, "sales_returns"), REPORT_DAY)


# The original report's statement: one row per invoice x payment x line x lot, all left joins.
def day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary's figures for the report day."""
    t = Ledger(spark, folder)
    return dashboard.day_summary(t.invoices, t.payments, t.invoice_lines, _optional(t, "stock_lots"), t.products,
                                 _optional(t, "sales_returns"), REPORT_DAY)


DAY_SUMMARY_SQL = f"""
SELECT DATE '2025-12-31' AS summary_date, total_sales AS sales, cash, mpesa, credit, total_invoices AS transactions,
       profit, net_sales, product_count, low_stock_count
FROM ({DASHBOARD_STATS_SQL})
"""


def daily_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's figures for every day of the ledger."""
    t = Ledger(spark, folder)
    return dashboard.daily_kpi_history(t.invoices, t.payments, t.invoice_lines, t.stock_lots,
                                       _optional(t, "sales_returns"))


DAILY_KPI_HISTORY_SQL = f"""
WITH inv AS (SELECT *, CAST(invoice_ts AS DATE) AS day FROM invoices WHERE invoice_ts IS NOT NULL),
     s AS (SELECT day, SUM(grand_total) AS total_sales, COUNT(*) AS total_invoices, SUM(discount) AS total_discount
           FROM inv GROUP BY 1),
     pm AS (SELECT inv.day, lower(trim(p.payment_mode, ' ')) AS m, COALESCE(p.amount, 0) AS a
            FROM payments p JOIN inv ON inv.invoice_id = p.invoice_id),
     tn AS (SELECT day, SUM(CASE WHEN m IN ('mpesa', 'm-pesa', 'm pesa') THEN a ELSE 0 END) AS mpesa,
                   SUM(CASE WHEN m IN ('credit', 'credit customer') THEN a ELSE 0 END) AS credit,
                   SUM(CASE WHEN m IN ('mpesa', 'm-pesa', 'm pesa', 'credit', 'credit customer') THEN 0 ELSE a END)
                     AS cash FROM pm GROUP BY 1),
     c AS ({_MEAN_COST}),
     pr AS (SELECT inv.day, SUM(l.total_amount - l.qty * COALESCE(c.c, 0)) AS profit
            FROM invoice_lines l JOIN inv ON inv.invoice_id = l.invoice_id LEFT JOIN c ON c.product_id = l.product_id
            GROUP BY 1),
     r AS (SELECT CAST(return_ts AS DATE) AS day, SUM(grand_total) AS returns FROM sales_returns
           WHERE return_ts IS NOT NULL GROUP BY 1),
     days AS (SELECT day FROM s UNION SELECT day FROM r)
SELECT d.day, CAST(COALESCE(s.total_sales, 0) AS DECIMAL(18,2)) AS total_sales,
       CAST(COALESCE(s.total_invoices, 0) AS BIGINT) AS total_invoices,
       CAST(COALESCE(s.total_discount, 0) AS DECIMAL(18,2)) AS total_discount,
       CAST(COALESCE(tn.cash, 0) AS DECIMAL(18,2)) AS cash, CAST(COALESCE(tn.mpesa, 0) AS DECIMAL(18,2)) AS mpesa,
       CAST(COALESCE(tn.credit, 0) AS DECIMAL(18,2)) AS credit, CAST(COALESCE(r.returns, 0) AS DECIMAL(18,2)) AS returns,
       CAST(COALESCE(pr.profit, 0) AS DECIMAL(18,2)) AS profit,
       CAST(COALESCE(s.total_sales, 0) - COALESCE(s.total_discount, 0) - COALESCE(r.returns, 0) AS DECIMAL(18,2))
         AS net_sales
FROM days d LEFT JOIN s ON s.day = d.day LEFT JOIN tn ON tn.day = d.day LEFT JOIN pr ON pr.day = d.day
LEFT JOIN r ON r.day = d.day
"""


def profit_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """The year's gross profit under the four costing rules."""
    t = Ledger(spark, folder)
    return profit.profit_by_method(profit.period_lines(t.invoice_lines, t.invoices, YEAR_START, YEAR_END),
                                   t.stock_lots)


PROFIT_BY_METHOD_SQL = f"""
WITH l AS (SELECT * FROM invoice_lines WHERE invoice_id IN (SELECT invoice_id FROM invoices WHERE {_YEAR})),
     c AS ({_MEAN_COST})
SELECT
  CAST((SELECT COALESCE(SUM(l.total_amount - l.qty * COALESCE(c.c, 0)), 0) FROM l LEFT JOIN c ON c.product_id = l.product_id)
       AS DECIMAL(18,2)) AS average_cost,
  CAST((SELECT COALESCE(SUM(l.total_amount - l.qty * k.purchase_rate), 0) FROM l JOIN stock_lots k ON k.product_id = l.product_id)
       AS DECIMAL(18,2)) AS lot_cost,
  CAST((SELECT COALESCE(SUM(total_amount - qty * COALESCE(purchase_rate, 0)), 0) FROM l) AS DECIMAL(18,2)) AS line_cost,
  CAST((SELECT COALESCE(SUM(COALESCE(margin, 0) * qty), 0) FROM l) AS DECIMAL(18,2)) AS margin
"""
