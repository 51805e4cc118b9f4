"""Invoice document jobs: every invoice as one nested record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import documents
from shopledger.sources.tables import Ledger


def invoice_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice with its lines and payments nested."""
    t = Ledger(spark, folder)
    return documents.invoice_documents(t.invoices, t.invoice_lines, t.payments)


INVOICE_DOCUMENTS_SQL = """
WITH l AS (SELECT invoice_id,
                  list({'line_id': line_id, 'product_id': product_id, 'barcode': barcode, 'qty': qty,
                        'sales_rate': sales_rate, 'purchase_rate': purchase_rate, 'margin': margin,
                        'discount_pct': discount_pct, 'discount': discount, 'vat_pct': vat_pct, 'vat': vat,
                        'total_amount': total_amount}
                       ORDER BY line_id, product_id NULLS FIRST, barcode NULLS FIRST, qty NULLS FIRST) AS lines
           FROM invoice_lines GROUP BY 1),
     p AS (SELECT invoice_id,
                  list({'payment_id': payment_id, 'payment_mode': payment_mode, 'amount': amount,
                        'payment_ts': payment_ts}
                       ORDER BY payment_id, payment_mode NULLS FIRST, amount NULLS FIRST) AS payments
           FROM payments GROUP BY 1)
SELECT i.invoice_id, i.invoice_no, i.invoice_ts, i.customer_name, i.salesman_name, i.grand_total, i.tendered,
       i.change_due, i.discount, i.discount_pct, i.tax_type, COALESCE(l.lines, []) AS lines,
       COALESCE(p.payments, []) AS payments
FROM invoices i LEFT JOIN l ON l.invoice_id = i.invoice_id LEFT JOIN p ON p.invoice_id = i.invoice_id
"""


def sale_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice as the sales screen shows it, lines of unknown products left out."""
    t = Ledger(spark, folder)
    return documents.sale_documents(t.invoices, t.invoice_lines, t.payments, t.products)


SALE_DOCUMENTS_SQL = """
WITH l AS (SELECT x.invoice_id,
                  list({'line_id': x.line_id, 'product_id': x.product_id, 'product_name': pr.product_name,
                        'product_code': pr.product_code, 'qty': x.qty, 'sales_rate': x.sales_rate,
                        'purchase_rate': x.purchase_rate, 'margin': x.margin, 'total_amount': x.total_amount}
                       ORDER BY x.line_id, x.product_id) AS lines
           FROM invoice_lines x JOIN products pr ON pr.product_id = x.product_id GROUP BY 1),
     p AS (SELECT invoice_id,
                  list({'payment_id': payment_id, 'payment_mode': payment_mode, 'amount': amount,
                        'payment_ts': payment_ts, 'payment_ref': payment_ref}
                       ORDER BY payment_id, payment_mode NULLS FIRST, amount NULLS FIRST) AS payments
           FROM payments GROUP BY 1)
SELECT i.invoice_id, i.invoice_no, i.invoice_ts, i.customer_name, i.salesman_name, i.grand_total, i.tendered,
       i.change_due, i.discount, i.discount_pct, i.tax_type, i.currency_code, i.exchange_rate, i.open_id,
       COALESCE(l.lines, []) AS lines, COALESCE(p.payments, []) AS payments
FROM invoices i LEFT JOIN l ON l.invoice_id = i.invoice_id LEFT JOIN p ON p.invoice_id = i.invoice_id
"""
