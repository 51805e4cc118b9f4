"""Catalogue edits: the set-based merge must equal applying the edit log one edit at a time."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from shopledger.jobs import maintenance as jobs
from shopledger.operators.maintenance import EDITABLE


def _sequential(products, edits, now):
    table = {p["product_id"]: dict(p) for p in products}
    top = max(table, default=0)
    rejected = []
    for e in sorted(edits, key=lambda e: e["seq"]):
        if e["action"] == "insert":
            top += 1
            row = {c: e[c] for c in EDITABLE}
            row.update(product_id=top, added_ts=now, stock=None)
            table[top] = row
        elif e["action"] in ("update", "delete"):
            pid = e["product_id"]
            if pid is None or pid not in table:
                rejected.append(e["seq"])
            elif e["action"] == "update":
                table[pid].update({c: e[c] for c in EDITABLE})
            else:
                del table[pid]
    return table, rejected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_equals_one_edit_at_a_time(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    products = pq.read_table(os.path.join(path, "products.parquet")).to_pylist()
    edits = pq.read_table(os.path.join(path, "product_edits.parquet")).to_pylist()
    now = jobs.EDIT_NOW
    expected, rejected = _sequential(products, edits, now)
    out = jobs.apply_product_edits(spark, path, target=str(tmp_path / "merged"))
    got = {r["product_id"]: r.asDict() for r in out.collect()}
    assert set(got) == set(expected)
    for pid, row in expected.items():
        for c in EDITABLE + ["added_ts", "stock"]:
            assert got[pid][c] == row[c], (pid, c)
    reported = spark.read.parquet(str(tmp_path / "merged" / "rejected")).collect()
    assert sorted(r["seq"] for r in reported) == sorted(rejected)


def test_inserted_products_join_the_table_once(spark, odd, tmp_path):
    for _ in range(2):
        new = {r.product_id for r in jobs.insert_products(spark, odd, str(tmp_path)).collect()}
    old = [r["product_id"] for r in pq.read_table(os.path.join(odd, "products.parquet")).to_pylist()]
    table = spark.read.parquet(f"{tmp_path}/products")
    assert sorted(r.product_id for r in table.collect()) == sorted([*old, *new])
    assert new and min(new) > max(old)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_versions_follow_the_edits(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    products = pq.read_table(os.path.join(path, "products.parquet")).to_pylist()
    edits = pq.read_table(os.path.join(path, "product_edits.parquet")).to_pylist()
    versions = {p["product_id"]: [dict(p, from_seq=None, to_seq=None)] for p in products}
    top = max(versions, default=0)
    for e in sorted(edits, key=lambda e: e["seq"]):
        values = {c: e[c] for c in EDITABLE}
        if e["action"] == "insert":
            top += 1
            versions[top] = [dict(values, product_id=top, added_ts=jobs.EDIT_NOW, stock=None, from_seq=e["seq"], to_seq=None)]
        elif versions.get(e["product_id"]) and versions[e["product_id"]][-1]["to_seq"] is None:
            last = versions[e["product_id"]][-1]
            last["to_seq"] = e["seq"]
            if e["action"] == "update":
                versions[e["product_id"]].append(dict(last, **values, from_seq=e["seq"], to_seq=None))
    expected = {(pid, n): v for pid, all_of in versions.items() for n, v in enumerate(all_of, 1)}

    assert jobs.product_change_history(spark, path, str(tmp_path)).count() == len(expected)
    got = {(r.product_id, r.version_no): r.asDict() for r in spark.read.parquet(f"{tmp_path}/versions").collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert {c: got[key][c] for c in row} == row
