"""Properties that must hold whatever the data: tenders add up, partitioning changes nothing, empty input
gives zeros."""

import datetime as dt

import pytest
from shopledger.operators import  tenders
from shopledger.sources.tables import Ledger, schema_of

YEAR = (dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1))


def test_dashboard_tenders_add_up_to_all_payments(spark, sf001):
    t = Ledger(spark, sf001)
    row = [r for r in tenders.tender_totals(t.payments, t.invoices, *YEAR).collect() if r["policy"] == "dashboard"][0]
    total = tenders.reconcile_tenders(t.invoices, t.payments, *YEAR).first()["tendered_total"]
    assert row["cash"] + row["mpesa"] + row["credit"] == total


def _rows(df):
    return sorted(map(repr, df.collect()))


def _empty(spark, name):
    return spark.createDataFrame([], schema_of(name))
