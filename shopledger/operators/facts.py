"""The ledger as one table of sold lines for analysts, and the VAT return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.joins import spread_join
from shopledger.functions.money import money, qty, sum0
from shopledger.functions.text import clean_key
from shopledger.operators.sales import category_key


def _single_lines(lines: DataFrame) -> DataFrame:
    """Each line once. Copies of a line name the same invoice, so rows dealt and sorted by invoice serve the next join as well.

    A sort goes to disk where memory is short; a table of all lines seen, as for dropping duplicates, takes several times as much.
    """
    copies = Window.partitionBy("invoice_id", "line_id").orderBy("line_id")
    return lines.repartition("invoice_id").withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")


def sales_facts(lines: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Every line of a known invoice once, with its day, customer, clerk, product, category, revenue and profit.

    Profit is the line's total less its cost at sale, and NULL without a total or quantity.
    """
    sold = _single_lines(lines.select("line_id", "invoice_id", "product_id", "qty", "purchase_rate", "total_amount")).join(
        invoices.select("invoice_id", F.to_date("invoice_ts").alias("sale_day"), "customer_id", "salesman_id"), "invoice_id")
    names = products.select("product_id", "product_name", category_key(F.col("category")).alias("category_key"))
    none = F.lit(0)
    return spread_join(sold, names, "product_id", "line_id", how="left").select(
        "line_id", "invoice_id", "sale_day", "customer_id", "salesman_id", "product_id",
        F.coalesce("product_name", F.lit("Unknown")).alias("product_name"),
        F.coalesce("category_key", F.lit("uncategorized")).alias("category_key"),
        qty(F.coalesce("qty", none)).alias("qty"), money(F.coalesce("total_amount", none)).alias("revenue"),
        money(F.col("total_amount") - F.col("qty") * F.coalesce("purchase_rate", none)).alias("profit"))


def lines_without_invoice(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every line whose invoice is unknown, once and as stored."""
    return lines.join(invoices.select("invoice_id"), "invoice_id", "left_anti").select(lines.columns).dropDuplicates(["line_id"])


def monthly_vat(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Taxable amount and VAT as stored, per month and rate; undated lines and lines without a rate are groups too.

    On invoices marked as exclusive VAT comes on top of the line totals; on all others the totals contain it.
    """
    on_top = F.coalesce(clean_key(F.col("tax_type")) == "exclusive", F.lit(False))
    taxed = _single_lines(lines.select("line_id", "invoice_id", "vat_pct", "vat", "total_amount")).join(
        invoices.select("invoice_id", F.trunc(F.to_date("invoice_ts"), "month").alias("month"), on_top.alias("on_top")),
        "invoice_id")
    contained = F.when(F.col("on_top"), 0).otherwise(F.coalesce("vat", F.lit(0)))
    return taxed.groupBy("month", "vat_pct").agg(
        money(F.sum(F.coalesce("total_amount", F.lit(0)) - contained)).alias("taxable_amount"),
        money(sum0(F.col("vat"))).alias("vat"), F.count("*").alias("line_count"),
        F.count_if((F.col("vat_pct") > 0) & F.col("vat").isNull()).alias("lines_without_vat"))
