"""Listing and directory jobs: invoice ranges, searches and pages, purchases, customers and suppliers."""

from __future__ import annotations

import hashlib

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import directory, listings, search_index
from shopledger.session import output_dir
from shopledger.sources.sinks import export_json
from shopledger.sources.tables import Ledger

REPORT_DAY = dt.date(2025, 12, 31)

_SUMMARY = ("invoice_id, invoice_no, invoice_ts, customer_name, salesman_name, grand_total, tendered, change_due, "
            "discount")


def invoices_between(spark: SparkSession, folder: str) -> DataFrame:
    """June 2025's invoices (through midnight of 1 July), newest first."""
    return listings.invoices_between(Ledger(spark, folder).invoices, dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1))


INVOICES_BETWEEN_SQL = f"""
SELECT {_SUMMARY} FROM invoices
WHERE invoice_ts >= TIMESTAMP '2025-06-01 00:00:00' AND invoice_ts <= TIMESTAMP '2025-07-01 00:00:00'
ORDER BY invoice_ts DESC, invoice_id DESC
"""


def search_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose number, customer or salesperson contains 'walk'."""
    return listings.search_invoices(Ledger(spark, folder).invoices, "walk")


def search_invoices_by_index(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The same search through an index of text pieces, which is written first; later searches can read it again."""
    target = target or output_dir(spark, "search_index", hashlib.sha1(folder.encode()).hexdigest()[:16])
    search_index.build_search_index(Ledger(spark, folder).invoices, target)
    return search_index.search_with_index(spark, target, "walk")


SEARCH_INVOICES_SQL = f"""
SELECT {_SUMMARY} FROM invoices
WHERE COALESCE(invoice_no ILIKE '%walk%', false) OR COALESCE(customer_name ILIKE '%walk%', false)
   OR COALESCE(salesman_name ILIKE '%walk%', false)
ORDER BY invoice_ts DESC NULLS LAST, invoice_id DESC
"""


def recent_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest invoices."""
    return listings.recent_invoices(Ledger(spark, folder).invoices, 10)


RECENT_INVOICES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY invoice_ts DESC NULLS LAST, invoice_id DESC) AS INTEGER) AS position, {_SUMMARY}
FROM invoices ORDER BY invoice_ts DESC NULLS LAST, invoice_id DESC LIMIT 10
"""


def latest_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """December's 1000 highest-numbered invoices for the sales list."""
    return listings.latest_invoices(Ledger(spark, folder).invoices, dt.date(2025, 12, 1), dt.date(2025, 12, 31), 1000)


LATEST_INVOICES_SQL = """
SELECT invoice_id, COALESCE(invoice_no, '') AS invoice_no, invoice_ts, COALESCE(customer_name, '') AS customer_name,
       COALESCE(salesman_name, '') AS salesman_name, COALESCE(grand_total, 0) AS grand_total,
       COALESCE(tendered, 0) AS tendered, COALESCE(change_due, 0) AS change_due, COALESCE(discount, 0) AS discount,
       COALESCE(open_id, '') AS open_id, COALESCE(currency_code, '') AS currency_code,
       COALESCE(exchange_rate, 0) AS exchange_rate, COALESCE(discount_pct, 0) AS discount_pct,
       COALESCE(tax_type, '') AS tax_type
FROM invoices WHERE CAST(invoice_ts AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
ORDER BY invoice_id DESC LIMIT 1000
"""


def latest_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier bills of the 30 days up to the report day's midnight, highest id first, at most 1000."""
    return listings.latest_purchases(Ledger(spark, folder).purchases, dt.datetime(2025, 12, 1),
                                     dt.datetime(2025, 12, 31), 1000)


LATEST_PURCHASES_SQL = """
SELECT purchase_id, COALESCE(invoice_no, '') AS invoice_no, purchase_ts, COALESCE(purchase_type, '') AS purchase_type,
       COALESCE(sub_total, 0) AS sub_total, COALESCE(grand_total, 0) AS grand_total,
       COALESCE(supplier_name, '') AS supplier_name, COALESCE(product_name, '') AS product_name,
       COALESCE(status, '') AS status
FROM purchases
WHERE purchase_ts >= TIMESTAMP '2025-12-01 00:00:00' AND purchase_ts <= TIMESTAMP '2025-12-31 00:00:00'
ORDER BY purchase_id DESC LIMIT 1000
"""


def search_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Page 1 of the customer directory search for 'ka'."""
    return listings.search_customers(Ledger(spark, folder).customers, "ka", 1, 100)


SEARCH_CUSTOMERS_SQL = """
WITH m AS (SELECT * FROM customers
           WHERE COALESCE(customer_name ILIKE '%ka%', false) OR COALESCE(contact_no ILIKE '%ka%', false)
              OR COALESCE(email ILIKE '%ka%', false))
SELECT customer_id, COALESCE(customer_name, '') AS customer_name, COALESCE(contact_no, '') AS contact_no,
       COALESCE(email, '') AS email, COALESCE(address, '') AS address, COALESCE(city, '') AS city,
       COALESCE(state, '') AS state, COALESCE(country, '') AS country, added_ts,
       (SELECT COUNT(*) FROM m) AS total_matches
FROM m ORDER BY customer_id DESC LIMIT 100
"""


def customers_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Directory records of the customers who bought on the report day."""
    t = Ledger(spark, folder)
    return listings.customers_by_id(t.customers, listings.buyers_on(t.invoices, REPORT_DAY))


CUSTOMERS_BY_ID_SQL = """
SELECT customer_id, COALESCE(customer_name, '') AS customer_name, COALESCE(contact_no, '') AS contact_no,
       COALESCE(email, '') AS email, COALESCE(address, '') AS address, COALESCE(city, '') AS city,
       COALESCE(state, '') AS state, COALESCE(country, '') AS country, added_ts
FROM customers
WHERE customer_id IN (SELECT customer_id FROM invoices
                      WHERE invoice_ts >= TIMESTAMP '2025-12-31' AND invoice_ts < TIMESTAMP '2026-01-01')
"""


def search_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Page 1 of the supplier directory search for 'ka', with each supplier's bills."""
    t = Ledger(spark, folder)
    return directory.search_suppliers(t.suppliers, t.purchases, "ka", 1, 100)


def export_invoice_summaries(spark: SparkSession, folder: str, export_to: str | None = None) -> DataFrame:
    """Every invoice summary exported as camelCase JSON, one folder per invoice date."""
    rows = listings.invoice_export_rows(Ledger(spark, folder).invoices)
    export_json(rows, export_to or output_dir(
        spark, "invoice_summaries", hashlib.sha1(folder.encode()).hexdigest()[:16]), partition_by=["invoice_date"])
    return rows


EXPORT_INVOICE_SUMMARIES_SQL = """
SELECT invoice_id AS invoiceId, invoice_no AS invoiceNo, invoice_ts AS invoiceDate, customer_name AS customerName,
       salesman_name AS salesmanName, grand_total AS grandTotal, tendered, change_due AS change, discount,
       CAST(invoice_ts AS DATE) AS invoice_date
FROM invoices
"""

