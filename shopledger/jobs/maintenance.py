"""Catalogue maintenance jobs over the pending product edits. Each writes the resulting product table (and the
report of edits that named no product) under the job output folder and returns the resulting view. The table lies in a
folder named after the input folder, so a rerun replaces it."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import maintenance
from shopledger.session import output_dir
from shopledger.sources.sinks import write_batch, write_table
from shopledger.sources.tables import Ledger

# The time stamped on products inserted by the shop's maintenance run.
EDIT_NOW = dt.datetime(2025, 12, 31, 18, 0, 0)


def _write(spark: SparkSession, job: str, folder: str, target: str | None, tables: dict[str, DataFrame]) -> str:
    target = target or output_dir(spark, job, hashlib.sha1(folder.encode()).hexdigest()[:16])
    for name, df in tables.items():
        write_table(df, f"{target}/{name}")
    return target


def insert_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the inserted products to the product table; returns the new rows.

    The table keeps the opening catalogue and the insertions in parts of their own, and a rerun replaces both.
    """
    t = Ledger(spark, folder)
    new = maintenance.insert_products(t.products, t.product_edits, EDIT_NOW)
    target = target or output_dir(spark, "insert_products", hashlib.sha1(folder.encode()).hexdigest()[:16])
    write_batch(t.products, f"{target}/products", 0)
    write_batch(maintenance.append_products(t.products.limit(0), new), f"{target}/products", 1)
    written = spark.read.parquet(f"{target}/products").where("batch_id = 1")
    return (new.select("seq", "product_id").join(written, "product_id")
            .select("seq", "product_id", "added_ts", "product_code", "product_name", "category", "barcode",
                    "purchase_cost", "sales_cost", "reorder_point"))


INSERT_PRODUCTS_SQL = """
WITH i AS (SELECT *, ROW_NUMBER() OVER (ORDER BY seq) AS rank FROM product_edits WHERE action = 'insert')
SELECT seq, (SELECT COALESCE(MAX(product_id), 0) FROM products) + rank AS product_id,
       TIMESTAMP '2025-12-31 18:00:00' AS added_ts, product_code, product_name, category, barcode, purchase_cost,
       sales_cost, reorder_point
FROM i
"""


def update_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply the update edits (last per product wins); returns every product with a changed flag."""
    t = Ledger(spark, folder)
    updated, unknown = maintenance.update_products(t.products, t.product_edits)
    out = _write(spark, "update_products", folder, target, {"products": updated.drop("changed"), "unknown_ids": unknown})
    written = spark.read.parquet(f"{out}/products")
    return written.join(updated.select("product_id", "changed"), "product_id").select(
        "product_id", "changed", "product_name", "category", "purchase_cost", "sales_cost", "reorder_point",
        "barcode")


UPDATE_PRODUCTS_SQL = """
WITH u AS (SELECT * FROM product_edits WHERE action = 'update' AND product_id IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1)
SELECT p.product_id, u.seq IS NOT NULL AS changed,
       CASE WHEN u.seq IS NOT NULL THEN u.product_name ELSE p.product_name END AS product_name,
       CASE WHEN u.seq IS NOT NULL THEN u.category ELSE p.category END AS category,
       CASE WHEN u.seq IS NOT NULL THEN u.purchase_cost ELSE p.purchase_cost END AS purchase_cost,
       CASE WHEN u.seq IS NOT NULL THEN u.sales_cost ELSE p.sales_cost END AS sales_cost,
       CASE WHEN u.seq IS NOT NULL THEN u.reorder_point ELSE p.reorder_point END AS reorder_point,
       CASE WHEN u.seq IS NOT NULL THEN u.barcode ELSE p.barcode END AS barcode
FROM products p LEFT JOIN u ON u.product_id = p.product_id
"""


def delete_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Hard-delete the products named by delete edits; returns the remaining products."""
    t = Ledger(spark, folder)
    remaining, unknown = maintenance.delete_products(t.products, t.product_edits)
    out = _write(spark, "delete_products", folder, target, {"products": remaining, "unknown_ids": unknown})
    return spark.read.parquet(f"{out}/products").select("product_id", "product_name")


DELETE_PRODUCTS_SQL = """
SELECT product_id, product_name FROM products
WHERE product_id NOT IN (SELECT product_id FROM product_edits WHERE action = 'delete' AND product_id IS NOT NULL)
"""


def apply_product_edits(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the whole edit log in order; returns the resulting product table."""
    t = Ledger(spark, folder)
    merged = maintenance.apply_product_edits(t.products, t.product_edits, EDIT_NOW)
    out = _write(spark, "apply_product_edits", folder, target, {"products": merged.products, "rejected": merged.rejected})
    return spark.read.parquet(f"{out}/products")


def product_change_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every version of every product with all its columns; returns the versions' names, categories and prices."""
    t = Ledger(spark, folder)
    out = _write(spark, "product_change_history", folder, target, {
        "versions": maintenance.product_versions(t.products, t.product_edits, EDIT_NOW)})
    return spark.read.parquet(f"{out}/versions").select(
        "product_id", "version_no", "from_seq", "to_seq", "product_name", "category", "purchase_cost", "sales_cost",
        "reorder_point")
