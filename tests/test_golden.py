"""A hand-sized shop where the competing definitions give different answers; expected values are worked out
by hand. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shopledger.operators import  tenders
from shopledger.sources.tables import TABLE_SCHEMAS, schema_of

DAY = dt.date(2025, 3, 10)


def _frame(spark, name, columns, rows):
    full = [c for c, _ in TABLE_SCHEMAS[name]]
    data = [tuple(dict(zip(columns, r)).get(c) for c in full) for r in rows]
    return spark.createDataFrame(data, schema_of(name))


@pytest.fixture(scope="module")
def shop(spark):
    ts = dt.datetime.fromisoformat
    return {
        "products": _frame(spark, "products", ["product_id", "product_name", "category", "purchase_cost", "sales_cost",
                                               "reorder_point"],
                           [(1, "Tea", "Drinks", D(45), D(70), 10), (2, "Rice", " Food ", D(80), D(100), 5),
                            (3, "Soap", None, D(20), D(30), 3), (4, "Salt", "Food", D(5), D(10), 0)]),
        "stock_lots": _frame(spark, "stock_lots", ["product_id", "barcode", "qty", "purchase_rate", "sales_rate"],
                             [(1, "A", D(4), D(50), D(75)), (1, "B", D(8), D(60), D(80)), (2, "C", D(5), D(0), D(100)),
                              (4, "D", D(0), D(5), D(10))]),
        "invoices": _frame(spark, "invoices", ["invoice_id", "invoice_no", "invoice_ts", "grand_total", "discount"],
                           [(1, "RCT-1", ts("2025-03-10 00:00:00"), D(250), D(10)),
                            (2, "RCT-00007", ts("2025-03-10 09:30:00"), D(100), None),
                            (3, "RCT-X", ts("2025-03-10 23:59:59"), D(30), D(0)),
                            (4, "INV-9", ts("2025-03-09 08:00:00"), D(75), D(5))]),
        "invoice_lines": _frame(spark, "invoice_lines", ["line_id", "invoice_id", "product_id", "qty", "total_amount",
                                                         "purchase_rate", "margin"],
                                [(1, 1, 1, D(2), D(150), D(50), D(25)), (2, 1, 2, D(1), D(100), D(80), D(20)),
                                 (3, 2, 2, D(1), D(100), None, None), (4, 3, 3, D(1), D(30), D(20), D(10)),
                                 (5, 4, 1, D(1), D(75), D(50), D(25))]),
        "payments": _frame(spark, "payments", ["payment_id", "invoice_id", "payment_mode", "amount"],
                           [(1, 1, " Cash ", D(100)), (2, 1, "M Pesa", D(150)), (3, 2, "Credit Card", D(40)),
                            (4, 4, "Mobile Money", D(75))]),
        "sales_returns": _frame(spark, "sales_returns", ["return_ts", "grand_total"],
                                [(ts("2025-03-10 10:00:00"), D(20))]),
    }


def test_tender_vocabularies(shop):
    got = {r["policy"]: (r["cash"], r["mpesa"], r["credit"]) for r in
           tenders.tender_totals(shop["payments"], shop["invoices"], DAY, DAY + dt.timedelta(days=1)).collect()}
    assert got == {"dashboard": (140, 150, 0), "strict": (100, 0, 0), "contains": (100, 150, 40),
                   "listed": (100, 0, 40)}
