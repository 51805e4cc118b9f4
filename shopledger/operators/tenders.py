"""Payment splits: tender classification, per-mode totals and reconciliation of tenders against sales.

Payments are always selected through their invoice's date (a payment settled days later still belongs to the
day of its sale), with a semi join so that an invoice's payments are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.money import money, sum0
from shopledger.functions.periods import Moment, in_half_open, on_day
from shopledger.functions.tenders import POLICIES, tender_flags, tender_sums
from shopledger.functions.text import mode_key
from shopledger.operators.listings import SUMMARY_COLUMNS, newest_first


def classify_tenders(payments: DataFrame, policies: tuple[str, ...] = POLICIES) -> DataFrame:
    """One row per distinct payment_id with ``<policy>_<bucket>`` flags for each policy."""
    flags = []
    for policy in policies:
        for flag, bucket in zip(tender_flags(F.col("payment_mode"), policy), ("cash", "mpesa", "credit")):
            flags.append(flag.alias(f"{policy}_{bucket}"))
    return payments.dropDuplicates(["payment_id"]).select("payment_id", *flags)


def period_payments(payments: DataFrame, invoices: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Payments of invoices with start <= invoice_ts < end, whatever the payment date."""
    period = invoices.where(in_half_open(F.col("invoice_ts"), start, end)).select("invoice_id")
    return payments.join(period, "invoice_id", "left_semi")


def payments_by_mode(payments: DataFrame, invoices: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Amount and count per normalised mode (lower-cased, spaces trimmed; NULL is its own group)."""
    return (period_payments(payments, invoices, start, end)
            .groupBy(mode_key(F.col("payment_mode")).alias("payment_mode"))
            .agg(money(sum0(F.col("amount"))).alias("total_amount"), F.count(F.lit(1)).alias("payment_count")))


def tender_buckets(payments: DataFrame, policy: str) -> DataFrame:
    """One row: cash, mpesa and credit totals of ``payments`` under ``policy``."""
    return payments.agg(*[money(c).alias(n) for c, n in
                          zip(tender_sums(F.col("payment_mode"), F.col("amount"), policy), ("cash", "mpesa", "credit"))])


def tender_totals(payments: DataFrame, invoices: DataFrame, start: Moment, end: Moment,
                  policies: tuple[str, ...] = POLICIES) -> DataFrame:
    """One row per policy with its cash, mpesa and credit totals, all computed in a single pass."""
    sums = []
    for policy in policies:
        sums += tender_sums(F.col("payment_mode"), F.col("amount"), policy, prefix=f"{policy}_")
    wide = period_payments(payments, invoices, start, end).agg(*sums)
    stacked = ", ".join(f"'{p}', {p}_cash, {p}_mpesa, {p}_credit" for p in policies)
    return wide.select(F.expr(f"stack({len(policies)}, {stacked}) AS (policy, cash, mpesa, credit)")).select(
        "policy", money(F.col("cash")).alias("cash"), money(F.col("mpesa")).alias("mpesa"),
        money(F.col("credit")).alias("credit"))


def paid_per_invoice(payments: DataFrame) -> DataFrame:
    """Sum of payment amounts per invoice_id (NULL amounts add nothing)."""
    return payments.groupBy("invoice_id").agg(sum0(F.col("amount")).alias("paid"))


def reconcile_tenders(invoices: DataFrame, payments: DataFrame, start: Moment, end: Moment,
                      tolerance: float = 0.01) -> DataFrame:
    """One row comparing a period's sales with everything tendered for its invoices.

    Under the dashboard vocabulary every mode lands in one of the three buckets, so the tendered total is the
    sum of all payments of the period's invoices.
    """
    period = invoices.where(in_half_open(F.col("invoice_ts"), start, end)).select("invoice_id", "grand_total")
    joined = period.join(paid_per_invoice(payments), "invoice_id", "left")
    out = joined.agg(money(sum0(F.col("grand_total"))).alias("total_sales"),
                     money(sum0(F.col("paid"))).alias("tendered_total"))
    return _gap(out, tolerance)


def _gap(df: DataFrame, tolerance: float) -> DataFrame:
    gap = F.col("tendered_total") - F.col("total_sales")
    return df.withColumn("gap", money(gap)).withColumn("mismatch", F.abs(gap) > F.lit(tolerance))


def daily_tender_reconciliation(invoices: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per trading day: sales, everything tendered for that day's invoices, the gap and a mismatch flag."""
    dated = invoices.where(F.col("invoice_ts").isNotNull()).select(
        "invoice_id", "grand_total", F.to_date("invoice_ts").alias("day"))
    joined = dated.join(paid_per_invoice(payments), "invoice_id", "left")
    out = joined.groupBy("day").agg(money(sum0(F.col("grand_total"))).alias("total_sales"),
                                    money(sum0(F.col("paid"))).alias("tendered_total"))
    return _gap(out, tolerance)


def invoice_tenders(invoices: DataFrame, payments: DataFrame, day: Moment, policy: str = "listed") -> DataFrame:
    """A day's invoice summaries, newest first, each with total_cash, total_mpesa and total_credit of its
    payments under ``policy`` (0 when none)."""
    today = invoices.where(on_day(F.col("invoice_ts"), day)).select(*SUMMARY_COLUMNS)
    per_invoice = (payments.join(today.select("invoice_id"), "invoice_id", "left_semi")
                   .groupBy("invoice_id")
                   .agg(*tender_sums(F.col("payment_mode"), F.col("amount"), policy, prefix="total_")))
    buckets = ["total_cash", "total_mpesa", "total_credit"]
    return (today.join(per_invoice, "invoice_id", "left")
            .select(*SUMMARY_COLUMNS, *[money(F.coalesce(F.col(b), F.lit(0))).alias(b) for b in buckets])
            .orderBy(*newest_first()))
