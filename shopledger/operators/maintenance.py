"""Catalogue maintenance: inserting, updating and deleting products from a log of edits.

Edits are applied as a set-based merge that gives the same table as applying them one at a time in ``seq``
order. The last update of a product is picked with ``max_by`` (a combining aggregate), so a product edited a
great many times is still reduced in parallel; new product ids come from a bucketed ranking of the inserts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.periods import Moment, ts_lit
from shopledger.functions.sequence import bucket_bounds, bucket_of, consecutive_rank
from shopledger.sources.tables import PRODUCT_EDITABLE, TABLE_SCHEMAS

EDITABLE = [c for c, _ in PRODUCT_EDITABLE]
PRODUCT_COLUMNS = [c for c, _ in TABLE_SCHEMAS["products"]]


def _next_ids(products: DataFrame, inserts: DataFrame) -> DataFrame:
    ranked = consecutive_rank(inserts, "seq", "rank")
    top = products.agg(F.coalesce(F.max("product_id"), F.lit(0).cast("bigint"))).scalar()
    return ranked.withColumn("product_id", (top + F.col("rank")).cast("bigint")).drop("rank")


def insert_products(products: DataFrame, edits: DataFrame, now: Moment) -> DataFrame:
    """New products for the 'insert' edits: id = highest existing id + rank of the insert by seq (any id on the
    edit is ignored), added_ts = now, no stock figure, editable columns as given. Keeps ``seq``."""
    inserts = edits.where(F.col("action") == "insert").drop("product_id")
    return _next_ids(products, inserts).select(
        "seq", "product_id", *EDITABLE, ts_lit(now).alias("added_ts"), F.lit(None).cast("decimal(18,3)").alias("stock"))


def append_products(products: DataFrame, new: DataFrame) -> DataFrame:
    return products.select(*PRODUCT_COLUMNS).unionByName(new.select(*PRODUCT_COLUMNS))


def last_updates(edits: DataFrame) -> DataFrame:
    """Per product id, the editable columns of its highest-seq 'update' edit (and that seq)."""
    updates = edits.where((F.col("action") == "update") & F.col("product_id").isNotNull())
    return updates.groupBy("product_id").agg(
        F.max_by(F.struct(*EDITABLE), F.col("seq")).alias("change"), F.max("seq").alias("update_seq"))


def _replace(products: DataFrame, changes: DataFrame) -> DataFrame:
    joined = products.join(changes, "product_id", "left")
    changed = F.col("update_seq").isNotNull()
    cols = [F.when(changed, F.col(f"change.{c}")).otherwise(F.col(c)).alias(c) if c in EDITABLE else F.col(c)
            for c in PRODUCT_COLUMNS]
    return joined.select(*cols, changed.alias("changed"))


def update_products(products: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace all editable columns (NULLs included) of products that have 'update' edits, last one winning.
    Returns (products with a ``changed`` flag, update edits whose id names no product)."""
    changes = last_updates(edits)
    unknown = (edits.where((F.col("action") == "update") & F.col("product_id").isNotNull())
               .join(products.select("product_id"), "product_id", "left_anti").select("seq", "action", "product_id"))
    return _replace(products, changes), unknown


def delete_products(products: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove products named by 'delete' edits (no cascade). Returns (remaining products, deleted ids that
    named no product)."""
    ids = edits.where((F.col("action") == "delete") & F.col("product_id").isNotNull()).select("product_id").distinct()
    remaining = products.join(ids, "product_id", "left_anti")
    unknown = ids.join(products.select("product_id"), "product_id", "left_anti")
    return remaining, unknown


@dataclass
class Merge:
    products: DataFrame   # the resulting product table
    rejected: DataFrame   # (seq, action, product_id) of updates and deletes that named no product at their time


def _judge(products: DataFrame, inserted: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The updates and deletes, each with ``acts``, and the delete_seq of every deleted product.

    An edit acts only if its product exists at that moment: it was in the table or inserted by an earlier edit, and not
    deleted by an earlier edit.
    """
    existing = products.select("product_id", F.lit(None).cast("bigint").alias("created_seq"))
    born = (existing.unionByName(inserted.select("product_id", F.col("seq").alias("created_seq")))
            .withColumn("known", F.lit(True)))
    events = (edits.where(F.col("action").isin("update", "delete")).select("seq", "action", "product_id")
              .join(born, "product_id", "left")
              .withColumn("alive", F.coalesce(F.col("known"), F.lit(False))
                          & (F.col("created_seq").isNull() | (F.col("created_seq") < F.col("seq")))))
    first_delete = (events.where(F.col("alive") & (F.col("action") == "delete"))
                    .groupBy("product_id").agg(F.min("seq").alias("delete_seq")))
    return events.join(first_delete, "product_id", "left").withColumn(
        "acts", F.col("alive") & (F.col("delete_seq").isNull() | (F.col("seq") <= F.col("delete_seq")))), first_delete


def apply_product_edits(products: DataFrame, edits: DataFrame, now: Moment) -> Merge:
    """Apply inserts, updates and deletes in seq order. Edits whose product does not exist at that moment are reported
    and change nothing."""
    inserted = insert_products(products, edits, now)
    checked, first_delete = _judge(products, inserted, edits)
    rejected = checked.where(~F.col("acts")).select("seq", "action", "product_id")
    acting_updates = checked.where(F.col("acts") & (F.col("action") == "update")).select("seq")
    changes = last_updates(edits.join(acting_updates, "seq", "left_semi"))
    table = append_products(products, inserted).join(first_delete, "product_id", "left_anti")
    return Merge(_replace(table, changes).drop("changed"), rejected)


def product_versions(products: DataFrame, edits: DataFrame, now: Moment) -> DataFrame:
    """Every version that each product had while the edits were applied in seq order, with all product columns.

    ``from_seq`` is the edit that began a version (NULL for the given catalogue) and ``to_seq`` the one that ended it
    (NULL for those that remain). Versions are numbered by cutting the log into stretches, so that the many edits of one
    product are sorted by several tasks.
    """
    inserted = insert_products(products, edits, now)
    checked, first_delete = _judge(products, inserted, edits)
    first = products.select(F.lit(None).cast("bigint").alias("from_seq"), *PRODUCT_COLUMNS).unionByName(
        inserted.select(F.col("seq").alias("from_seq"), *PRODUCT_COLUMNS))
    updates = edits.drop("product_id").join(
        checked.where(F.col("acts") & (F.col("action") == "update")).select("seq", "product_id"), "seq").join(
        first.select("product_id", "added_ts", "stock"), "product_id")
    versions = first.unionByName(updates.select(F.col("seq").alias("from_seq"), *PRODUCT_COLUMNS)).withColumn(
        "stretch", bucket_of(F.col("from_seq"), bucket_bounds(edits, "seq")))

    in_order = Window.partitionBy("product_id").orderBy("stretch")
    stretches = versions.groupBy("product_id", "stretch").agg(F.count("*").alias("n"), F.min("from_seq").alias("starts")).select(
        "product_id", "stretch", (F.sum("n").over(in_order) - F.col("n")).alias("earlier"),
        F.lead("starts").over(in_order).alias("next_starts")).join(first_delete, "product_id", "left")
    within = Window.partitionBy("product_id", "stretch").orderBy(F.col("from_seq").asc_nulls_first())
    return versions.withColumn("place", F.row_number().over(within)).withColumn(
        "next_seq", F.lead("from_seq").over(within)).join(stretches, ["product_id", "stretch"]).select(
        (F.col("earlier") + F.col("place")).alias("version_no"), "from_seq",
        F.coalesce("next_seq", "next_starts", "delete_seq").alias("to_seq"), *PRODUCT_COLUMNS)
