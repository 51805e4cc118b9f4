"""Ledger integrity checks: orphaned lines and payments, and receipt numbers used twice.

Orphan checks use semi-join reduction: the distinct keys a fact table names are compared with the dimension
first (a small result), and only that short list of missing keys is joined back to the facts. The hot product
that a tenth of all lines name therefore never crosses a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import money, sum0
from shopledger.functions.text import ledger_key


def _missing_keys(facts: DataFrame, key: str, dimension: DataFrame, dim_key: str, flag: str) -> DataFrame:
    named = facts.select(key).where(F.col(key).isNotNull()).distinct()
    missing = named.join(dimension.select(F.col(dim_key).alias(key)), key, "left_anti")
    return missing.withColumn(flag, F.lit(True))


def orphan_lines(lines: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines naming a missing invoice, or a non-NULL product id missing from the catalogue."""
    no_invoice = _missing_keys(lines, "invoice_id", invoices, "invoice_id", "missing_invoice")
    no_product = _missing_keys(lines, "product_id", products, "product_id", "missing_product")
    # Copies of a line are identical rows, so filtering before de-duplicating gives the same result while only
    # the few orphans are shuffled.
    flagged = (lines.select("line_id", "invoice_id", "product_id")
               .join(no_invoice, "invoice_id", "left").join(no_product, "product_id", "left"))
    return (flagged.select("line_id", "invoice_id", "product_id",
                           F.coalesce(F.col("missing_invoice"), F.lit(False)).alias("missing_invoice"),
                           F.coalesce(F.col("missing_product"), F.lit(False)).alias("missing_product"))
            .where(F.col("missing_invoice") | F.col("missing_product"))
            .dropDuplicates(["line_id"]))


def orphan_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct payments whose invoice does not exist."""
    missing = _missing_keys(payments, "invoice_id", invoices, "invoice_id", "missing")
    return (payments.join(missing.select("invoice_id"), "invoice_id", "left_semi")
            .select("payment_id", "invoice_id", "payment_mode", "amount", "payment_ts")
            .dropDuplicates(["payment_id"]))


def duplicate_invoice_numbers(invoices: DataFrame) -> DataFrame:
    """Receipt numbers (case and trailing blanks ignored) held by two or more invoices, with their ids.

    Keys are counted first with a combining aggregate; ids are gathered only for the repeated keys.
    """
    keyed = invoices.where(F.col("invoice_no").isNotNull()).select(
        ledger_key(F.col("invoice_no")).alias("number_key"), "invoice_id")
    repeated = keyed.groupBy("number_key").agg(F.count(F.lit(1)).alias("invoice_count")).where(
        F.col("invoice_count") >= 2)
    ids = keyed.join(repeated.select("number_key"), "number_key", "left_semi").groupBy("number_key").agg(
        F.sort_array(F.collect_list("invoice_id")).alias("invoice_ids"))
    return repeated.join(ids, "number_key").select("number_key", "invoice_count", "invoice_ids")


def invoice_amount_gaps(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices whose stored amounts contradict each other by more than a cent.

    ``total_gap`` is the total less the sum of the lines, ``change_gap`` the change less what the tendered money
    leaves, ``wrong_lines`` the lines whose total is not quantity times rate less discount. A gap with a missing
    amount is NULL and lists no invoice. Copies of a line count once.
    """
    off = F.abs(F.col("total_amount") - (F.col("qty") * F.col("sales_rate") - F.coalesce("discount", F.lit(0)))) > 0.01
    # Dealt by invoice once: copies, sums and the join all use it.
    sums = lines.select("invoice_id", "line_id", "qty", "sales_rate", "discount", "total_amount").repartition(
        "invoice_id").dropDuplicates(["invoice_id", "line_id"]).groupBy("invoice_id").agg(
        sum0(F.col("total_amount")).alias("lines_total"), F.count_if(off).alias("wrong_lines"))
    total = money(F.coalesce("lines_total", F.lit(0)))
    return invoices.select("invoice_id", "grand_total", "tendered", "change_due").join(sums, "invoice_id", "left").select(
        "invoice_id", total.alias("lines_total"), money(F.col("grand_total") - total).alias("total_gap"),
        money(F.col("change_due") - (F.col("tendered") - F.col("grand_total"))).alias("change_gap"),
        F.coalesce("wrong_lines", F.lit(0)).alias("wrong_lines")).where(
        (F.abs("total_gap") > 0.01) | (F.abs("change_gap") > 0.01) | (F.col("wrong_lines") > 0))
