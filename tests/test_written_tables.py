"""Tables that jobs write: what a second run replaces, what counts as nothing, and figures worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shopledger.jobs import listings
from shopledger.jobs.warehouse import store_ledger
from shopledger.operators import access, payables, search_index, tenders
from shopledger.operators.listings import search_invoices
from shopledger.sources.sinks import export_json, read_batches, write_batch
from shopledger.sources.tables import Ledger, schema_of


def test_a_batch_written_again_without_rows_leaves_none(spark, tmp_path):
    rows = spark.range(3)
    write_batch(rows, f"{tmp_path}/t", 0)
    write_batch(rows, f"{tmp_path}/t", 1)
    write_batch(rows.where("id > 9"), f"{tmp_path}/t", 0)
    assert {r.batch_id for r in read_batches(spark, f"{tmp_path}/t").collect()} == {1}


def test_missing_table_is_none_and_unreadable_table_an_error(spark, tmp_path):
    assert read_batches(spark, f"{tmp_path}/none") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_batches(spark, f"{tmp_path}/broken").collect()


def test_stored_ledger_joins_by_invoice_without_a_shuffle(spark, sf0001):
    stored = store_ledger(spark, sf0001, "shop_test", buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = Ledger(spark, sf0001)
        for name in ("invoice_lines", "payments"):
            joined = stored.table(name).join(stored.invoices, "invoice_id")
            assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
            assert joined.count() == plain.table(name).join(plain.invoices, "invoice_id").count() > 0
        totals = [tenders.reconcile_tenders(x.invoices, x.payments, "2024-01-01", "2026-01-01").collect() for x in (stored, plain)]
        assert totals[0] == totals[1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP DATABASE shop_test CASCADE")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_with_an_index_finds_what_a_scan_finds(spark, request, folder, tmp_path):
    invoices = Ledger(spark, request.getfixturevalue(folder)).invoices
    search_index.build_search_index(invoices, str(tmp_path), block_ids=500)
    some = invoices.where("length(invoice_no) > 8").orderBy("invoice_id").first().invoice_no
    for term in ("walk", "WALK%in", "a_k", "ka", "é", some, some[2:].lower(), f"{some[:5]}%{some[-3:]}", "[x", "zzzqqq"):
        assert search_index.search_with_index(spark, str(tmp_path), term).collect() == search_invoices(invoices, term).collect()
    ready = listings.search_invoices_by_index(spark, request.getfixturevalue(folder), str(tmp_path / "job"))
    assert ready.collect() == search_invoices(invoices, "walk").collect()
    found = search_index.search_with_index(spark, str(tmp_path), some)
    assert 0 < len(found.inputFiles())
    assert "PartitionFilters: [block" in found._jdf.queryExecution().executedPlan().toString().replace("isnotnull(", "")
    with pytest.raises(ValueError):
        search_index.search_with_index(spark, str(tmp_path), " ")


def test_tenders_of_a_day_by_hand(spark):
    day, moments = dt.date(2025, 12, 31), ("2025-12-30 23:59:59", "2025-12-31 00:00:00", "2025-12-31 23:59:59", "2026-01-01 00:00:00", None)
    invoices = spark.createDataFrame(list(enumerate(moments)), "invoice_id long, ts string").select(
        "invoice_id", F.col("ts").cast("timestamp_ntz").alias("invoice_ts"),
        *[F.lit(None).cast("string").alias(c) for c in ("invoice_no", "customer_name", "salesman_name")],
        *[F.lit(1).cast("decimal(18,2)").alias(c) for c in ("grand_total", "tendered", "change_due", "discount")])
    payments = spark.createDataFrame(
        [(1, "Cash", 5), (1, " CASH ", 2), (1, "M-Pesa", 3), (1, "Credit", 4), (1, "Barter", 9), (1, None, 8), (1, "Cash", None),
         (0, "Cash", 7), (3, "Cash", 7)], "invoice_id long, payment_mode string, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    rows = tenders.invoice_tenders(invoices, payments, day).collect()
    assert [(r.invoice_id, r.total_cash, r.total_mpesa, r.total_credit) for r in rows] == [(2, 0, 0, 0), (1, 7, 3, 4)]


def test_registered_staff_by_hand(spark):
    # Made up for the test.
    requests = spark.createDataFrame([(" u1 ", "A"), ("  ", "B"), (None, "C")], "user_id string, name string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("user_type", "email", "contact_no", "payroll_type")])
    now = dt.datetime(2025, 12, 31, 18)
    roster, rejected = access.register_users(spark.createDataFrame([], schema_of("users")), requests, now)
    assert [(r.user_id, r.name, r.active, r.joined_ts) for r in roster.collect()] == [("u1", "A", "1", now)]
    assert sorted((r.name, r.reason) for r in rejected.collect()) == [("B", "empty_user_id"), ("C", "empty_user_id")]


def test_second_export_replaces_the_first(spark, tmp_path):
    days = spark.createDataFrame([(1, "a"), (2, "b")], "total_sales int, day string")
    export_json(days, f"{tmp_path}/out", ["day"])
    export_json(days.where("day = 'b'"), f"{tmp_path}/out", ["day"])
    assert [(r.totalSales, r.day) for r in spark.read.json(f"{tmp_path}/out").collect()] == [(2, "b")]


def test_payables_by_hand(spark):
    day = dt.datetime(2025, 12, 1)
    bills = spark.createDataFrame(
        [(1, "Kavi ", " UNPAID", Decimal("100.00"), day), (2, "kavi", "Partially Paid", Decimal("50.00"), dt.datetime(2025, 11, 30)),
         (3, "kavi", "Paid", Decimal("9.00"), day), (4, None, "unpaid", None, None), (5, "kavi", None, Decimal("9.00"), day)],
        "purchase_id long, supplier_name string, status string, grand_total decimal(18,2), purchase_ts timestamp_ntz")
    paid = spark.createDataFrame([(2, Decimal("20.00")), (2, None), (2, Decimal("5.00"))], "purchase_id long, amount decimal(18,2)")
    rows = {r.supplier_key: r for r in payables.supplier_payables(bills, paid, dt.date(2025, 12, 31)).collect()}
    kavi = rows["kavi"]
    assert (kavi.unpaid_bills, kavi.partially_paid_bills, kavi.amount_due, kavi.oldest_bill) == (
        1, 1, Decimal("125.00"), dt.date(2025, 11, 30))
    assert (kavi.due_to_30, kavi.due_31_to_60, kavi.due_over_90, kavi.due_undated) == (100, 25, 0, 0)
    assert (rows[None].unpaid_bills, rows[None].amount_due) == (1, 0)


def test_registered_staff_and_rejected_requests(spark, sf0001, tmp_path):
    from shopledger.jobs.access import register_users

    asked = spark.read.parquet(f"{sf0001}/registration_requests.parquet")
    users = spark.read.parquet(f"{sf0001}/users.parquet").count()
    roster = register_users(spark, sf0001, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert roster.count() + rejected.count() == users + asked.count()
    assert rejected.where(F.trim("user_id") != "").count() == 0
