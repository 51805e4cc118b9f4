"""Receivables: invoices whose payments fall short of their total, and balances per customer.

Payments are reduced to one row per invoice (amount paid and the modes used) before they meet the invoices,
so an invoice is never repeated by its payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import MONEY, money
from shopledger.functions.sequence import exclusive_running_sums


def payment_status(payments: DataFrame) -> DataFrame:
    """Per invoice: ``paid`` (sum of amounts) and ``payment_modes`` (raw non-NULL modes joined by ', ' in
    payment_id order, repeats kept, NULL when none)."""
    return payments.groupBy("invoice_id").agg(
        F.sum("amount").alias("paid"),
        F.expr("listagg(payment_mode, ', ') WITHIN GROUP (ORDER BY payment_id)").alias("payment_modes"))


def unpaid_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices with a total above what was paid: paid, outstanding, 'Not Paid' or 'Partially Paid', and the
    modes used; newest first (NULL times last), then id descending."""
    joined = (invoices.where(F.col("grand_total").isNotNull())
              .join(payment_status(payments), "invoice_id", "left")
              .withColumn("paid", F.coalesce(F.col("paid"), F.lit(0).cast(MONEY))))
    owing = joined.where(F.col("grand_total") > F.col("paid"))
    return owing.select(
        "invoice_id", "invoice_no", "invoice_ts", "customer_name", "grand_total",
        money(F.col("paid")).alias("paid"), money(F.col("grand_total") - F.col("paid")).alias("outstanding"),
        F.when(F.col("paid") == 0, F.lit("Not Paid")).otherwise(F.lit("Partially Paid")).alias("status"),
        "payment_modes",
    ).orderBy(F.col("invoice_ts").desc_nulls_last(), F.col("invoice_id").desc())


def receivables_by_customer(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer_id as stored (walk-in 0 and NULL are groups of their own): number of under-paid invoices,
    total outstanding and the oldest such invoice's time."""
    owing = (invoices.where(F.col("grand_total").isNotNull())
             .join(payments.groupBy("invoice_id").agg(F.sum("amount").alias("paid")), "invoice_id", "left")
             .withColumn("paid", F.coalesce(F.col("paid"), F.lit(0).cast(MONEY)))
             .where(F.col("grand_total") > F.col("paid")))
    return owing.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("unpaid_invoices"),
        money(F.sum(F.col("grand_total") - F.col("paid"))).alias("total_outstanding"),
        F.min("invoice_ts").alias("oldest_invoice_ts"))


def customer_statements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Each registered customer's invoices and payments in order of time, with the running balance.

    A payment without a time has its invoice's. Entries of one time go invoices first, then by id; those without a time
    come first. Walk-in customers (0 or NULL) have no statement; copies of a payment count once.
    """
    billed = invoices.where("customer_id <> 0").select("customer_id", "invoice_id", "invoice_ts", "grand_total")
    paid = payments.dropDuplicates(["payment_id"]).join(billed, "invoice_id")
    amount = F.coalesce("amount", F.lit(0))
    entries = billed.select(
        "customer_id", F.lit("invoice").alias("entry_type"), F.col("invoice_id").alias("entry_id"), "invoice_id",
        F.col("invoice_ts").alias("entry_ts"), money(F.coalesce("grand_total", F.lit(0))).alias("amount")).unionByName(
        paid.select("customer_id", F.lit("payment").alias("entry_type"), F.col("payment_id").alias("entry_id"),
                    "invoice_id", F.coalesce("payment_ts", "invoice_ts").alias("entry_ts"), money(-amount).alias("amount")))
    # Sums run within a day, so that a customer with very many entries is spread over tasks.
    summed = exclusive_running_sums(
        entries.withColumn("entries", F.lit(1)).withColumn("place", F.struct("entry_ts", "entry_type", "entry_id"))
        .withColumn("day", F.coalesce(F.unix_date(F.to_date("entry_ts")), F.lit(-(1 << 31)))),
        ["customer_id"], "place", ["entries", "amount"], "day")
    return summed.select(
        "customer_id", (F.col("entries_before") + 1).cast("bigint").alias("entry_no"), "entry_type", "entry_id", "invoice_id",
        "entry_ts", "amount", money(F.col("amount_before") + F.col("amount")).alias("balance"))
