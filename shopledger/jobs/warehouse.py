"""Storing the ledger for analysts: as catalogue tables that join without a shuffle, and as one table of sold lines."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import facts
from shopledger.session import output_dir
from shopledger.sources.sinks import store_by_invoice, write_table
from shopledger.sources.tables import Ledger

#: The tables that are joined by invoice, and what dates their rows. Lines have no date of their own.
FACTS = {"invoices": "invoice_ts", "invoice_lines": None, "payments": "payment_ts"}


def store_ledger(spark: SparkSession, folder: str, database: str, buckets: int = 64) -> Ledger:
    """Copy a folder's ledger to the tables of ``database``; returns the ledger as read from there.

    The large tables are dealt to ``buckets`` by invoice: choose as many as the cluster runs tasks at once, or more for
    buckets of a few hundred megabytes. The other tables are stored as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    ledger = Ledger(spark, folder)
    for name, date_col in FACTS.items():
        store_by_invoice(ledger.table(name), f"{database}.{name}", buckets=buckets, date_col=date_col)
    for name in ("products", "stock_lots", "sales_returns", "purchases", "customers"):
        if ledger.has(name):
            ledger.table(name).write.mode("overwrite").saveAsTable(f"{database}.{name}")
    return Ledger(spark, database, fmt="catalog")


def load_sales_warehouse(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every sold line, in one folder for each day, and the lines of unknown invoices apart; returns the former.

    A repeated load replaces both tables.
    """
    t = Ledger(spark, folder)
    target = target or output_dir(spark, "load_sales_warehouse", hashlib.sha1(folder.encode()).hexdigest()[:16])
    sold = facts.sales_facts(t.invoice_lines, t.invoices, t.products)
    write_table(sold.hint("rebalance", "sale_day"), f"{target}/sales", partition_by=["sale_day"], whole=True)
    write_table(facts.lines_without_invoice(t.invoice_lines, t.invoices), f"{target}/set_aside")
    return spark.read.schema(sold.schema).parquet(f"{target}/sales").select(sold.columns)


LOAD_SALES_WAREHOUSE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM invoice_lines),
     p AS (SELECT product_id, product_name, lower(regexp_replace(category, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS k
           FROM products)
SELECT line_id, invoice_id, CAST(invoice_ts AS DATE) AS sale_day, customer_id, salesman_id, l.product_id,
       COALESCE(product_name, 'Unknown') AS product_name, COALESCE(NULLIF(k, ''), 'uncategorized') AS category_key,
       COALESCE(qty, 0) AS qty, COALESCE(total_amount, 0) AS revenue,
       CAST(total_amount - qty * COALESCE(purchase_rate, 0) AS DECIMAL(18,2)) AS profit
FROM l JOIN invoices USING (invoice_id) LEFT JOIN p ON p.product_id = l.product_id
"""
