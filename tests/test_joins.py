"""A key with most rows is joined like any other."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.functions.joins import spread_join
from shopledger.operators import customers


def test_hot_key_keeps_every_row_once(spark):
    lines = spark.range(1000).select(F.col("id").alias("line_id"), F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("product_id"))
    products = spark.createDataFrame([(1, "tea"), (10, "salt")], "product_id long, name string")
    joined = spread_join(lines, products, "product_id", "line_id")
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, lines.join(products, "product_id").collect()))


def test_copied_dimension_is_not_sent_whole_to_every_task(spark):
    lines = spark.range(1000).select(F.col("id").alias("line_id"), (F.col("id") % 10).alias("product_id"))
    products = spark.range(10).select(F.col("id").alias("product_id"), F.lit("tea").alias("name"))
    for how in ("inner", "left"):
        joined = spread_join(lines, products, "product_id", "line_id", how=how)
        assert len(joined.collect()) == 1000
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
