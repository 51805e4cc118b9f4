"""Live aggregates kept current as rows arrive: daily sales, payment totals per day and mode, product sales.

Each is a streaming ``groupBy`` in update mode. Spark combines partial aggregates before the state shuffle, so
a product that receives a tenth of all lines adds one partial row per task, not one per line. No watermark is
set by default because back-dated sales must still count on their own date; the state is one row per key
(day, day and mode, or product), which stays bounded by the calendar and the catalogue. An optional
``lateness`` bounds the state of the daily aggregates when very late rows may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopledger.functions.money import QTY, money, sum0
from shopledger.functions.text import mode_key
from shopledger.streaming.changelog import changelog_writer


def daily_sales_updates(invoices: DataFrame, lateness: str | None = None) -> DataFrame:
    """Per calendar date of invoice_ts: total_sales, transactions, total_discount (NULL times left out)."""
    rows = invoices.where(F.col("invoice_ts").isNotNull())
    if lateness:
        # Watermarks need a session-zone timestamp; the wall-clock value is kept by reading it as UTC.
        rows = rows.withColumn("event_ts", F.to_utc_timestamp(F.col("invoice_ts").cast("timestamp"), "UTC"))
        rows = rows.withWatermark("event_ts", lateness)
        group = F.window("event_ts", "1 day")
        out = rows.groupBy(group.alias("w")).agg(
            money(sum0(F.col("grand_total"))).alias("total_sales"), F.count(F.lit(1)).alias("transactions"),
            money(sum0(F.col("discount"))).alias("total_discount"))
        return out.select(F.to_date(F.col("w.start")).alias("sale_date"), "total_sales", "transactions",
                          "total_discount")
    return rows.groupBy(F.to_date("invoice_ts").alias("sale_date")).agg(
        money(sum0(F.col("grand_total"))).alias("total_sales"), F.count(F.lit(1)).alias("transactions"),
        money(sum0(F.col("discount"))).alias("total_discount"))


def payment_mode_updates(payments: DataFrame) -> DataFrame:
    """Per (calendar date of payment_ts, normalised mode): total_amount and payment_count."""
    return (payments.where(F.col("payment_ts").isNotNull())
            .groupBy(F.to_date("payment_ts").alias("day"), mode_key(F.col("payment_mode")).alias("payment_mode"))
            .agg(money(sum0(F.col("amount"))).alias("total_amount"), F.count(F.lit(1)).alias("payment_count")))


def product_sales_updates(lines: DataFrame) -> DataFrame:
    """Per non-NULL product_id: all-time qty, revenue and line_count."""
    return (lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(sum0(F.col("qty")).cast(QTY).alias("qty"), money(sum0(F.col("total_amount"))).alias("revenue"),
                 F.count(F.lit(1)).alias("line_count")))


def start_changelog(updates: DataFrame, sink: str, checkpoint: str, keys: list[str], available_now: bool = True,
                    processing_time: str | None = None, name: str | None = None, compact_every: int = 20) -> StreamingQuery:
    """Run a streaming aggregate with one row per ``keys`` into a changelog folder, restartable from ``checkpoint``."""
    writer = (updates.writeStream.outputMode("update").foreachBatch(changelog_writer(sink, keys, compact_every))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
