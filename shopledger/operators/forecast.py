"""Daily demand forecast per product.

Daily quantity is counted per (product, date); days without sales are zero, so each product's history is
completed with a generated calendar (``sequence`` exploded per product, no join to a calendar table). The
forecast for a day is the median of the product's daily quantities on the same weekday over the training
window: the median minimises absolute error, and the weekday keeps the weekly shape of demand. Everything is
grouped per product, and the busy products are chosen with a top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.periods import Moment, as_date, in_half_open


def daily_quantity(lines: DataFrame, invoices: DataFrame, first: Moment, last: Moment) -> DataFrame:
    """(product_id, day, qty): quantity sold per product and calendar date in [first, last], NULL qty as 0."""
    dated = invoices.where(in_half_open(F.col("invoice_ts"), as_date(first), as_date(last) + dt.timedelta(days=1)))
    return (lines.where(F.col("product_id").isNotNull())
            .join(dated.select("invoice_id", F.to_date("invoice_ts").alias("day")), "invoice_id")
            .groupBy("product_id", "day").agg(F.sum(F.coalesce(F.col("qty"), F.lit(0))).alias("qty")))


def busiest_products(daily: DataFrame, count: int) -> DataFrame:
    """The ``count`` products with the highest total quantity (ties by product id)."""
    totals = daily.groupBy("product_id").agg(F.sum("qty").alias("total"))
    return totals.orderBy(F.col("total").desc(), F.col("product_id").asc()).limit(count).select("product_id")


def _calendar(products: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    days = F.sequence(F.lit(first.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date"))
    return products.select("product_id", F.explode(days).alias("day"))


def demand_forecast(lines: DataFrame, invoices: DataFrame, train_first: Moment, train_last: Moment,
                    horizon_first: Moment, horizon_last: Moment, products: int = 100) -> DataFrame:
    """Forecast daily quantity for the busiest ``products`` over [horizon_first, horizon_last] from the
    history in [train_first, train_last]; forecasts are >= 0."""
    t0, t1 = as_date(train_first), as_date(train_last)
    h0, h1 = as_date(horizon_first), as_date(horizon_last)
    daily = daily_quantity(lines, invoices, t0, t1)
    busy = busiest_products(daily, products)
    history = (_calendar(busy, t0, t1).join(daily, ["product_id", "day"], "left")
               .withColumn("qty", F.coalesce(F.col("qty"), F.lit(0)).cast("double"))
               .withColumn("weekday", F.dayofweek("day")))
    weekday_median = history.groupBy("product_id", "weekday").agg(F.median("qty").alias("forecast_qty"))
    horizon = _calendar(busy, h0, h1).withColumn("weekday", F.dayofweek("day"))
    return (horizon.join(weekday_median, ["product_id", "weekday"], "left")
            .select("product_id", "day",
                    F.greatest(F.coalesce(F.col("forecast_qty"), F.lit(0.0)), F.lit(0.0)).alias("forecast_qty")))
