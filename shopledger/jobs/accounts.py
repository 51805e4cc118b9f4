"""Checks of stored amounts, and the customers' accounts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import customers, quality, receivables
from shopledger.session import output_dir
from shopledger.sources.sinks import write_table
from shopledger.sources.tables import Ledger


def audit_invoice_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose total, change or lines don't add up."""
    t = Ledger(spark, folder)
    return quality.invoice_amount_gaps(t.invoices, t.invoice_lines)


AUDIT_INVOICE_AMOUNTS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM invoice_lines),
     s AS (SELECT invoice_id, SUM(COALESCE(total_amount, 0)) AS t,
                  COUNT(*) FILTER (abs(total_amount - (qty * sales_rate - COALESCE(discount, 0))) > 0.01) AS wrong_lines
           FROM l GROUP BY 1),
     g AS (SELECT invoice_id, COALESCE(t, 0) AS lines_total, grand_total - COALESCE(t, 0) AS total_gap,
                  change_due - (tendered - grand_total) AS change_gap, COALESCE(wrong_lines, 0) AS wrong_lines
           FROM invoices LEFT JOIN s USING (invoice_id))
SELECT * FROM g WHERE abs(total_gap) > 0.01 OR abs(change_gap) > 0.01 OR wrong_lines > 0
"""


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered customer's account statement."""
    t = Ledger(spark, folder)
    return receivables.customer_statements(t.invoices, t.payments)


CUSTOMER_STATEMENTS_SQL = """
WITH i AS (SELECT * FROM invoices WHERE customer_id <> 0),
     p AS (SELECT DISTINCT ON (payment_id) * FROM payments),
     e AS (SELECT customer_id, 'invoice' AS entry_type, invoice_id AS entry_id, invoice_id, invoice_ts AS entry_ts,
                  COALESCE(grand_total, 0) AS amount FROM i
           UNION ALL
           SELECT customer_id, 'payment', payment_id, invoice_id, COALESCE(payment_ts, invoice_ts), -COALESCE(amount, 0)
           FROM p JOIN i USING (invoice_id))
SELECT customer_id, ROW_NUMBER() OVER w AS entry_no, entry_type, entry_id, invoice_id, entry_ts, amount,
       SUM(amount) OVER w AS balance
FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY entry_ts NULLS FIRST, entry_type, entry_id
                    ROWS UNBOUNDED PRECEDING)
"""


def merge_duplicate_customers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every customer's surviving id and the person's purchases. The directory with one record for each person and the
    invoices under surviving ids are written as tables."""
    t = Ledger(spark, folder)
    target = target or output_dir(spark, "merge_duplicate_customers", hashlib.sha1(folder.encode()).hexdigest()[:16])
    survivors = customers.surviving_ids(t.customers)
    write_table(survivors, f"{target}/surviving_ids")
    survivors = spark.read.schema(survivors.schema).parquet(f"{target}/surviving_ids")
    write_table(t.customers.join(survivors.where("customer_id = surviving_id"), "customer_id", "left_semi"),
                f"{target}/customers")
    write_table(customers.with_surviving_ids(t.invoices, survivors), f"{target}/invoices")
    return customers.merged_sales(survivors, t.invoices)


MERGE_DUPLICATE_CUSTOMERS_SQL = r"""
WITH k AS (SELECT customer_id, regexp_replace(contact_no, '[^0-9]', '', 'g') AS digits,
                  trim(regexp_replace(lower(customer_name), '[\s\p{Z}\x{85}]+', ' ', 'g')) AS name FROM customers),
     s AS (SELECT customer_id, CASE WHEN name <> '' AND digits <> ''
                                    THEN MIN(customer_id) OVER (PARTITION BY name, digits) ELSE customer_id END AS surviving_id
           FROM k),
     b AS (SELECT surviving_id, COUNT(DISTINCT s.customer_id) AS registrations, COUNT(invoice_id) AS invoice_count,
                  COALESCE(SUM(grand_total), 0) AS total_sales
           FROM s LEFT JOIN invoices i ON i.customer_id = s.customer_id GROUP BY 1)
SELECT customer_id, surviving_id, registrations, invoice_count, total_sales FROM s JOIN b USING (surviving_id)
"""


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the customers won in each month come back in later months."""
    return customers.retention(Ledger(spark, folder).invoices)


CUSTOMER_RETENTION_SQL = """
WITH i AS (SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, COALESCE(grand_total, 0) AS total
           FROM invoices WHERE customer_id <> 0 AND invoice_ts IS NOT NULL),
     c AS (SELECT customer_id, MIN(month) AS cohort_month FROM i GROUP BY 1),
     n AS (SELECT cohort_month, COUNT(*) AS cohort_customers FROM c GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, cohort_customers,
       COUNT(DISTINCT customer_id) AS active_customers, COUNT(DISTINCT customer_id) / cohort_customers AS retention,
       SUM(total) AS sales
FROM i JOIN c USING (customer_id) JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_customers
"""


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's scores for how recently, how often and for how much they bought in 2025."""
    return customers.value_scores(Ledger(spark, folder).invoices, "2025-01-01", "2026-01-01")


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (SELECT customer_id, CAST(MAX(invoice_ts) AS DATE) AS last_purchase, COUNT(*) AS invoice_count,
                  COALESCE(SUM(grand_total), 0) AS total_sales
           FROM invoices WHERE customer_id <> 0 AND invoice_ts >= '2025-01-01' AND invoice_ts < '2026-01-01' GROUP BY 1)
SELECT *, 1 + 5 * (RANK() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER (),
       1 + 5 * (RANK() OVER (ORDER BY invoice_count) - 1) // COUNT(*) OVER (),
       1 + 5 * (RANK() OVER (ORDER BY total_sales) - 1) // COUNT(*) OVER ()
FROM c
"""


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each customer, learnt from all sales before December 2025."""
    t = Ledger(spark, folder)
    return customers.recommend_products(t.invoices, t.invoice_lines, t.products, "2025-12-01")


RECOMMEND_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id
           FROM invoices JOIN invoice_lines USING (invoice_id) JOIN products USING (product_id)
           WHERE customer_id <> 0 AND invoice_ts < '2025-12-01'),
     n AS (SELECT product_id, COUNT(customer_id) AS buyers FROM products LEFT JOIN b USING (product_id) GROUP BY 1),
     free AS (SELECT customer_id, product_id, buyers FROM (SELECT DISTINCT customer_id FROM b), n
              WHERE (customer_id, product_id) NOT IN (SELECT (customer_id, product_id) FROM b))
SELECT customer_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) AS rank, product_id
FROM free QUALIFY rank <= 10
"""
