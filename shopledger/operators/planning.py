"""What to order, and what sells together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import qty, sum0
from shopledger.functions.periods import Moment
from shopledger.operators.profit import period_lines


def products_bought_together(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Pairs of products on at least ``min_baskets`` invoices together, with how much more often than by chance.

    A product on fewer invoices can be in no such pair and is left out before pairs are built.
    """
    baskets = lines.where("product_id IS NOT NULL").select("invoice_id", "product_id").distinct()
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets)
    often = baskets.join(sold.select("product_id"), "product_id", "left_semi").repartition("invoice_id")
    pairs = often.withColumnRenamed("product_id", "product_a").join(
        often.withColumnRenamed("product_id", "product_b"), "invoice_id").where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count("*").alias("baskets_both")).where(F.col("baskets_both") >= min_baskets)
    return pairs.join(sold.toDF("product_a", "baskets_a"), "product_a").join(
        sold.toDF("product_b", "baskets_b"), "product_b").select(
        "product_a", "product_b", "baskets_a", "baskets_b", "baskets_both",
        (F.col("baskets_both").cast("double") * baskets.agg(F.count_distinct("invoice_id")).scalar()
         / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))


def replenishment_plan(products: DataFrame, lots: DataFrame, lines: DataFrame, invoices: DataFrame, start: Moment,
                       end: Moment, days: int = 90, ahead: int = 30) -> DataFrame:
    """Per product: stock on hand, quantity sold in the ``days`` from ``start`` to ``end``, how many days the stock lasts at that
    rate, and what to order to keep the reorder point after ``ahead`` more days."""
    stock = lots.groupBy("product_id").agg(qty(sum0(F.col("qty"))).alias("on_hand"))
    sold = period_lines(lines, invoices, start, end).groupBy("product_id").agg(qty(sum0(F.col("qty"))).alias("sold_qty"))
    none = F.lit(0).cast("decimal(18,3)")
    known = products.select("product_id", F.coalesce("reorder_point", F.lit(0)).alias("least")).join(
        stock, "product_id", "left").join(sold, "product_id", "left").select(
        "product_id", "least", F.coalesce("on_hand", none).alias("on_hand"), F.coalesce("sold_qty", none).alias("sold_qty"))
    # In thousandths of a unit over all days, so that the division is exact.
    short = (F.col("least") - F.col("on_hand")) * 1000 * days + F.greatest("sold_qty", F.lit(0)) * 1000 * ahead
    unit = 1000 * days
    return known.withColumn("short", F.greatest(short.cast("bigint"), F.lit(0))).select(
        "product_id", "on_hand", "sold_qty",
        F.when(F.col("sold_qty") > 0, days * F.col("on_hand").cast("double") / F.col("sold_qty").cast("double")).alias("days_of_cover"),
        F.expr(f"(short + {unit - 1}) div {unit}").alias("order_qty"))
