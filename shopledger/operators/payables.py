"""Supplier bills that are still open, by supplier and age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import money, sum0
from shopledger.functions.text import clean_key, ledger_key

#: Age classes in days: column and the greatest age in it.
AGES = (("due_to_30", 30), ("due_31_to_60", 60), ("due_61_to_90", 90), ("due_over_90", None))


def supplier_payables(purchases: DataFrame, payments: DataFrame, today: dt.date) -> DataFrame:
    """One row per supplier (name ignoring case and trailing blanks) with unpaid or partially paid bills.

    A bill's due amount is its total less its payments, missing amounts as 0. Bills without a date count as undated.
    """
    status = clean_key(F.col("status"))
    bills = purchases.where(status.isin("unpaid", "partially paid")).select(
        "purchase_id", ledger_key(F.col("supplier_name")).alias("supplier_key"), status.alias("status"),
        F.coalesce("grand_total", F.lit(0)).alias("total"), F.to_date("purchase_ts").alias("day"))
    paid = payments.groupBy("purchase_id").agg(sum0(F.col("amount")).alias("paid"))
    due = bills.join(paid, "purchase_id", "left").withColumn("due", F.col("total") - F.coalesce("paid", F.lit(0))).withColumn(
        "age", F.datediff(F.lit(today), "day"))
    ages, above = [], F.lit(True)
    for name, most in AGES:
        here = above & (F.col("age") <= most) if most is not None else above
        ages.append(money(sum0(F.when(F.col("day").isNotNull() & here, F.col("due")))).alias(name))
        above = F.col("age") > most if most is not None else above
    return due.groupBy("supplier_key").agg(
        F.count_if(F.col("status") == "unpaid").alias("unpaid_bills"),
        F.count_if(F.col("status") == "partially paid").alias("partially_paid_bills"),
        money(sum0(F.col("due"))).alias("amount_due"), F.min("day").alias("oldest_bill"), *ages,
        money(sum0(F.when(F.col("day").isNull(), F.col("due")))).alias("due_undated"))
