"""Customer scores and recommendations on small made-up ledgers, and the stored sales table after a second load."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq

from shopledger.jobs import warehouse
from shopledger.operators import customers

INVOICES = "invoice_id long, customer_id long, invoice_ts timestamp_ntz, grand_total decimal(18,2)"


def test_equal_values_get_equal_scores(spark):
    day = dt.datetime(2025, 5, 1)
    totals = [10, 10, 10, 20, None, 30]  # the customer without a total counts as 0
    rows = [(i, i + 1, day, total) for i, total in enumerate(totals)] + [(90, 0, day, 5), (91, None, day, 5)]
    scores = customers.value_scores(spark.createDataFrame(
        [(a, b, c, None if d is None else Decimal(d)) for a, b, c, d in rows], INVOICES),
        "2025-01-01", "2026-01-01")
    got = {r.customer_id: (r.recency_score, r.frequency_score, r.money_score) for r in scores.collect()}
    assert got == {1: (1, 1, 1), 2: (1, 1, 1), 3: (1, 1, 1), 4: (1, 1, 4), 5: (1, 1, 1), 6: (1, 1, 5)}


def test_customers_get_what_they_lack(spark):
    bought = {1: [1, 2, 3, 5], 2: [1, 2], 3: [1, 2, 3, 4, 5, 6], 4: [6, 99]}  # 99 is in no catalogue
    day = dt.datetime(2025, 5, 1)
    invoices = spark.createDataFrame([(c, c, day, None) for c in bought], INVOICES)
    lines = spark.createDataFrame([(c, p) for c, own in bought.items() for p in own], "invoice_id long, product_id long")
    products = spark.createDataFrame([(p,) for p in range(1, 7)], "product_id long")
    # From most to fewest buyers: 1, 2, 3, 5, 6, 4.
    got = customers.recommend_products(invoices, lines, products, "2025-12-01", count=3)
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 6), (1, 2, 4), (2, 1, 3), (2, 2, 5), (2, 3, 6), (4, 1, 1), (4, 2, 2), (4, 3, 3)]


def test_every_line_is_loaded_or_set_aside(spark, odd, tmp_path):
    for _ in range(2):
        loaded = [r.line_id for r in warehouse.load_sales_warehouse(spark, odd, str(tmp_path)).collect()]
    aside = [r.line_id for r in spark.read.parquet(f"{tmp_path}/set_aside").collect()]
    lines = pq.read_table(os.path.join(odd, "invoice_lines.parquet"), columns=["line_id"]).to_pylist()
    assert sorted(loaded + aside) == sorted({r["line_id"] for r in lines})
