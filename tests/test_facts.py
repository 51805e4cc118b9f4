"""The table of sold lines holds each line once, at a memory that doesn't grow with the lines."""

import datetime as dt
from decimal import Decimal

from shopledger.operators.facts import sales_facts


def test_copies_of_a_line_are_dropped_by_sorting(spark):
    line = "line_id long, invoice_id long, product_id long, qty decimal(18,3), purchase_rate decimal(18,2), total_amount decimal(18,2)"
    rows = [(i, i % 3, 7, Decimal(2), Decimal(1), Decimal(5)) for i in range(9)]
    lines = spark.createDataFrame(rows + rows[:4] + rows[:1], line)
    invoices = spark.createDataFrame([(i, dt.datetime(2025, 1, 2), 5, "u1") for i in range(2)],
                                     "invoice_id long, invoice_ts timestamp_ntz, customer_id long, salesman_id string")
    products = spark.createDataFrame([(7, "tea", "Drinks")], "product_id long, product_name string, category string")
    facts = sales_facts(lines, invoices, products)
    assert sorted(r.line_id for r in facts.collect()) == [0, 1, 3, 4, 6, 7]
    # A hash table would hold all lines of a task at once.
    assert "HashAggregate" not in facts._jdf.queryExecution().executedPlan().toString()
