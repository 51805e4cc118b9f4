"""Ordering and assortment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import planning
from shopledger.sources.tables import Ledger


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that customers buy on the same invoice."""
    return planning.products_bought_together(Ledger(spark, folder).invoice_lines)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT invoice_id, product_id FROM invoice_lines WHERE product_id IS NOT NULL),
     n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
     p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets_both
           FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT product_a, product_b, na.n AS baskets_a, nb.n AS baskets_b, baskets_both,
       baskets_both::DOUBLE * (SELECT COUNT(DISTINCT invoice_id) FROM b) / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How long stock lasts at the rate of the last 90 days, and what to order for the next 30."""
    t = Ledger(spark, folder)
    return planning.replenishment_plan(t.products, t.stock_lots, t.invoice_lines, t.invoices, "2025-10-03", "2026-01-01")


REPLENISHMENT_PLAN_SQL = """
WITH h AS (SELECT product_id, SUM(qty) AS q FROM stock_lots GROUP BY 1),
     s AS (SELECT product_id, SUM(qty) AS q FROM invoice_lines JOIN invoices USING (invoice_id)
           WHERE invoice_ts >= TIMESTAMP '2025-10-03' AND invoice_ts < TIMESTAMP '2026-01-01' GROUP BY 1),
     a AS (SELECT p.product_id, COALESCE(reorder_point, 0) AS least, COALESCE(h.q, 0) AS on_hand, COALESCE(s.q, 0) AS sold_qty
           FROM products p LEFT JOIN h ON h.product_id = p.product_id LEFT JOIN s ON s.product_id = p.product_id)
SELECT product_id, on_hand, sold_qty, CASE WHEN sold_qty > 0 THEN 90 * on_hand::DOUBLE / sold_qty::DOUBLE END AS days_of_cover,
       greatest(0, (CAST(3000 * (least - on_hand) + 1000 * greatest(sold_qty, 0) AS BIGINT) + 2999) // 3000) AS order_qty
FROM a
"""
