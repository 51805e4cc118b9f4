"""The supplier directory, worked out by hand and against a plain computation."""

import os
import re

import pyarrow.parquet as pq
import pytest

from shopledger.jobs import listings
from shopledger.operators import directory
from shopledger.sources.tables import schema_of

_WS = re.compile(r"^[\s\u0085]+|[\s\u0085]+$")


def test_suppliers_are_found_by_name_phone_or_email(spark):
    # Made up for the test.
    rows = [(1, "Kamau Traders", None, None), (2, "Other", "0700 123 456", None), (3, "Third", None, "Sales@KAMAU.example.org"),
            (4, None, None, None), (5, "kamau traders ", "1", "")]
    suppliers = spark.createDataFrame([(*r, None, None, None, None, None) for r in rows], schema_of("suppliers"))
    bills = spark.createDataFrame([(1, None, None, None, None, 5, "KAMAU TRADERS", None, "Unpaid")],
                                  "purchase_id long, invoice_no string, purchase_ts timestamp_ntz, purchase_type string, "
                                  "sub_total int, grand_total int, supplier_name string, product_name string, status string")

    def ids(*search):
        return [(r.supplier_id, r.bill_count, r.unpaid_bills, r.total_matches)
                for r in directory.search_suppliers(suppliers, bills, *search).collect()]

    assert ids("kamau") == [(5, 1, 1, 3), (3, 0, 0, 3), (1, 1, 1, 3)]
    assert ids("123 4") == [(2, 0, 0, 1)]
    assert ids("kamau", 2, 2) == [(1, 1, 1, 3)]
    assert [i[0] for i in ids()] == [5, 4, 3, 2, 1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_supplier_directory_page(spark, request, folder):
    path = request.getfixturevalue(folder)
    suppliers, bills = (pq.read_table(os.path.join(path, f"{t}.parquet")).to_pylist() for t in ("suppliers", "purchases"))
    matches = [s for s in suppliers if any("ka" in (s[c] or "").lower() for c in ("supplier_name", "contact_no", "email"))]
    got = listings.search_suppliers(spark, path).collect()
    assert [r.supplier_id for r in got] == sorted((s["supplier_id"] for s in matches), reverse=True)[:100]
    for r in got:
        name = _WS.sub("", r.supplier_name).lower()
        own = [b for b in bills if name and b["supplier_name"] is not None and _WS.sub("", b["supplier_name"]).lower() == name]
        assert (r.bill_count, r.total_matches) == (len(own), len(matches))
        assert r.total_billed == sum(b["grand_total"] or 0 for b in own)
