"""The supplier directory: the register's entries with what the shop has been billed.

Bills name their supplier as free text, in several spellings and without an id. Spellings equal after trimming and
lower-casing are one supplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import money, sum0
from shopledger.functions.text import clean_key, strip_ws
from shopledger.operators.listings import directory_page, matching

SUPPLIER_COLUMNS = ["supplier_id", "supplier_name", "contact_no", "email", "address", "city", "state", "country",
                    "added_ts"]


def suppliers_from_purchases(purchases: DataFrame) -> DataFrame:
    """One row per supplier named on the bills (blank names left out)."""
    named = purchases.withColumn("supplier_key", clean_key(F.col("supplier_name"))).where(
        F.col("supplier_key").isNotNull() & (F.col("supplier_key") != ""))
    unpaid = clean_key(F.col("status")).isin("unpaid", "partially paid")
    return named.groupBy("supplier_key").agg(
        F.min(strip_ws(F.col("supplier_name"))).alias("supplier_name"),
        F.count(F.lit(1)).alias("bill_count"),
        money(sum0(F.col("grand_total"))).alias("total_billed"),
        F.count(F.when(unpaid, F.lit(1))).alias("unpaid_bills"),
        F.min("purchase_ts").alias("first_purchase_ts"),
        F.max("purchase_ts").alias("last_purchase_ts"))


def search_suppliers(suppliers: DataFrame, purchases: DataFrame, term: str | None = None, page: int = 1,
                     page_size: int = 100) -> DataFrame:
    """A page (id descending) of suppliers whose name, phone or email contains ``term`` ignoring case, with the number of
    matches; an empty term matches everyone. Each has the bills under its name: bill_count, total_billed, unpaid_bills
    and last_purchase_ts."""
    found = directory_page(matching(suppliers, ["supplier_name", "contact_no", "email"], term), "supplier_id", page,
                           page_size, SUPPLIER_COLUMNS).withColumn("supplier_key", clean_key(F.col("supplier_name")))
    named = purchases.withColumn("supplier_key", clean_key(F.col("supplier_name"))).join(
        found.select("supplier_key"), "supplier_key", "left_semi")
    bills = suppliers_from_purchases(named).select(
        "supplier_key", "bill_count", "total_billed", "unpaid_bills", "last_purchase_ts")
    none = F.lit(0).cast("bigint")
    return found.join(bills, "supplier_key", "left").select(
        *SUPPLIER_COLUMNS, F.coalesce("bill_count", none).alias("bill_count"),
        money(F.coalesce("total_billed", F.lit(0))).alias("total_billed"),
        F.coalesce("unpaid_bills", none).alias("unpaid_bills"), "last_purchase_ts", "total_matches").orderBy(
        F.col("supplier_id").desc())
