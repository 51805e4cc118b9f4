"""Catalogue and stock jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions.money import fill_defaults
from shopledger.functions.scalars import one_row
from shopledger.operators import inventory
from shopledger.sources.tables import Ledger

SEARCH_TERM, SEARCH_PAGE, SEARCH_PAGE_SIZE = "ma", 2, 100

_LOT_SUMMARY_SQL = """
  SELECT product_id, COALESCE(SUM(qty), 0) AS on_hand, MAX(purchase_rate) AS max_cost, MAX(sales_rate) AS max_price
  FROM stock_lots GROUP BY 1"""


def fill_product_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The product table cleaned for output (NULL text '', numbers 0, flags false; photo and time kept)."""
    return fill_defaults(Ledger(spark, folder).products, keep_null={"photo", "added_ts"})


FILL_PRODUCT_DEFAULTS_SQL = """
SELECT product_id, COALESCE(product_code, '') AS product_code, COALESCE(product_name, '') AS product_name,
       COALESCE(alias, '') AS alias, COALESCE(vat_commodity, '') AS vat_commodity,
       COALESCE(description, '') AS description, COALESCE(barcode, '') AS barcode, COALESCE(category, '') AS category,
       COALESCE(purchase_unit, '') AS purchase_unit, COALESCE(sales_unit, '') AS sales_unit,
       COALESCE(purchase_cost, 0) AS purchase_cost, COALESCE(sales_cost, 0) AS sales_cost,
       COALESCE(reorder_point, 0) AS reorder_point, added_ts, COALESCE(margin_pct, 0) AS margin_pct,
       COALESCE(show_ps, false) AS show_ps, COALESCE(button_ui_color, '') AS button_ui_color, photo,
       COALESCE(hs_code, '') AS hs_code, COALESCE(batch_no, '') AS batch_no, COALESCE(stock, 0) AS stock
FROM products
"""


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The full catalogue listing with stock on hand and effective cost and price."""
    t = Ledger(spark, folder)
    return inventory.product_catalog(t.products, t.stock_lots)


_CATALOG_SELECT = """
SELECT p.product_id, COALESCE(p.product_code, '') AS product_code, COALESCE(p.product_name, '') AS product_name,
       COALESCE(p.barcode, '') AS barcode, COALESCE(p.category, '') AS category,
       CAST(COALESCE(s.max_cost, p.purchase_cost, 0) AS DECIMAL(18,2)) AS cost,
       CAST(COALESCE(s.max_price, p.sales_cost, 0) AS DECIMAL(18,2)) AS price,
       CAST(COALESCE(s.on_hand, 0) AS DECIMAL(18,3)) AS available_qty,
       COALESCE(p.reorder_point, 0) AS reorder_point, '' AS supplier_name"""

PRODUCT_CATALOG_SQL = f"""
WITH s AS ({_LOT_SUMMARY_SQL})
{_CATALOG_SELECT}
FROM products p LEFT JOIN s ON s.product_id = p.product_id
ORDER BY p.product_id DESC
"""


def product_search_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page 2 (100 per page) of the catalogue search for 'ma', with the number of matches."""
    t = Ledger(spark, folder)
    return inventory.product_search_page(t.products, t.stock_lots, SEARCH_TERM, SEARCH_PAGE, SEARCH_PAGE_SIZE)


PRODUCT_SEARCH_PAGE_SQL = f"""
WITH s AS ({_LOT_SUMMARY_SQL}),
     m AS (SELECT * FROM products
           WHERE COALESCE(product_name ILIKE '%ma%', false) OR COALESCE(product_code ILIKE '%ma%', false)
              OR COALESCE(barcode ILIKE '%ma%', false) OR COALESCE(category ILIKE '%ma%', false)),
     pg AS (SELECT * FROM m ORDER BY product_id DESC LIMIT 100 OFFSET 100)
{_CATALOG_SELECT}, (SELECT COUNT(*) FROM m) AS total_matches
FROM pg p LEFT JOIN s ON s.product_id = p.product_id
ORDER BY p.product_id DESC
"""


def products_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Current records, with stock on hand, of the products named in the pending catalogue edits."""
    t = Ledger(spark, folder)
    return inventory.products_by_id(t.products, t.stock_lots, t.product_edits)


PRODUCTS_BY_ID_SQL = f"""
WITH s AS ({_LOT_SUMMARY_SQL})
SELECT p.product_id, COALESCE(p.product_code, '') AS product_code, COALESCE(p.product_name, '') AS product_name,
       COALESCE(p.barcode, '') AS barcode, COALESCE(p.category, '') AS category,
       COALESCE(p.purchase_cost, 0) AS cost, COALESCE(p.sales_cost, 0) AS price,
       CAST(COALESCE(s.on_hand, 0) AS DECIMAL(18,3)) AS available_qty, COALESCE(p.reorder_point, 0) AS reorder_point,
       COALESCE(p.show_ps, false) AS show_ps
FROM products p LEFT JOIN s ON s.product_id = p.product_id
WHERE p.product_id IN (SELECT product_id FROM product_edits WHERE product_id IS NOT NULL)
"""


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Stock on hand per product at mean lot cost and at listing price."""
    t = Ledger(spark, folder)
    return inventory.stock_valuation(t.products, t.stock_lots)


STOCK_VALUATION_SQL = """
WITH s AS (
  SELECT product_id, COALESCE(SUM(qty), 0) AS on_hand, MAX(sales_rate) AS max_price,
         SUM(CASE WHEN purchase_rate > 0 THEN purchase_rate END) AS pos_sum,
         COUNT(CASE WHEN purchase_rate > 0 THEN 1 END) AS pos_n
  FROM stock_lots GROUP BY 1),
j AS (
  SELECT p.product_id, CAST(COALESCE(s.on_hand, 0) AS DECIMAL(18,3)) AS on_hand,
         CASE WHEN COALESCE(s.pos_n, 0) = 0 THEN CAST(0 AS DECIMAL(18,6))
              ELSE CAST(CAST((2 * CAST(s.pos_sum * 100 AS HUGEINT) * 10000 + s.pos_n) // (2 * s.pos_n) AS DECIMAL(38,0))
                        * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) END AS unit_cost,
         CAST(COALESCE(s.max_price, p.sales_cost, 0) AS DECIMAL(18,2)) AS unit_price
  FROM products p LEFT JOIN s ON s.product_id = p.product_id)
SELECT product_id, on_hand, unit_cost, unit_price, CAST(on_hand * unit_cost AS DECIMAL(18,2)) AS cost_value,
       CAST(on_hand * unit_price AS DECIMAL(18,2)) AS retail_value
FROM j
"""


def low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Products at or below their reorder point, lowest stock first."""
    t = Ledger(spark, folder)
    return inventory.low_stock_alerts(t.products, t.stock_lots)


LOW_STOCK_ALERTS_SQL = """
WITH s AS (SELECT product_id, COALESCE(SUM(qty), 0) AS on_hand FROM stock_lots GROUP BY 1),
     j AS (SELECT p.*, CAST(COALESCE(s.on_hand, 0) AS DECIMAL(18,3)) AS current_stock
           FROM products p LEFT JOIN s ON s.product_id = p.product_id)
SELECT product_id, COALESCE(product_name, 'Unknown') AS product_name, COALESCE(product_code, 'N/A') AS product_code,
       COALESCE(category, 'Uncategorized') AS category, current_stock, reorder_point,
       CASE WHEN current_stock <= 0 THEN 'Out of Stock' ELSE 'Low Stock' END AS status
FROM j WHERE reorder_point > 0 AND current_stock <= reorder_point
ORDER BY current_stock, product_id
"""


def low_stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The low-stock count under its three definitions side by side."""
    t = Ledger(spark, folder)
    return one_row(*[inventory.low_stock_count(t.products, t.stock_lots, m).select(
        F.col("low_stock_count").alias(m)) for m in ("summed", "per_lot", "product_column")])


LOW_STOCK_COUNTS_SQL = """
WITH s AS (SELECT product_id, COALESCE(SUM(qty), 0) AS on_hand FROM stock_lots GROUP BY 1)
SELECT
  (SELECT COUNT(*) FROM products p LEFT JOIN s ON s.product_id = p.product_id
   WHERE p.reorder_point > 0 AND COALESCE(s.on_hand, 0) <= p.reorder_point) AS summed,
  (SELECT COUNT(*) FROM stock_lots l JOIN products p ON p.product_id = l.product_id
   WHERE p.reorder_point > 0 AND l.qty IS NOT NULL AND l.qty <= p.reorder_point) AS per_lot,
  (SELECT COUNT(*) FROM products WHERE reorder_point > 0 AND stock IS NOT NULL AND stock <= reorder_point)
    AS product_column
"""


def product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category filter's values."""
    return inventory.product_categories(Ledger(spark, folder).products)


PRODUCT_CATEGORIES_SQL = r"""
WITH t AS (SELECT regexp_replace(category, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS c FROM products)
SELECT MIN(c) AS category FROM t WHERE c IS NOT NULL AND c <> '' GROUP BY lower(c) ORDER BY lower(c)
"""


def lot_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stock lot keys held by more than one row."""
    return inventory.lot_key_conflicts(Ledger(spark, folder).stock_lots)


LOT_KEY_CONFLICTS_SQL = """
WITH k AS (SELECT *, rtrim(lower(barcode), ' ') AS barcode_key FROM stock_lots)
SELECT product_id, barcode_key, COUNT(*) AS row_count,
       COUNT(DISTINCT (product_id, barcode, qty, purchase_rate, sales_rate)) AS distinct_rows,
       COUNT(DISTINCT (product_id, barcode, qty, purchase_rate, sales_rate)) = 1 AS exact_repeat
FROM k GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""
