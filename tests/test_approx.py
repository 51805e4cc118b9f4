"""Approximate aggregates within their stated bounds, and the forecast against held-out December sales."""

import math

import pytest

from shopledger.jobs import approx
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    months = {}
    for month, total in con.execute("SELECT CAST(date_trunc('month', invoice_ts) AS DATE), grand_total FROM invoices "
                                    "WHERE invoice_ts IS NOT NULL AND grand_total IS NOT NULL").fetchall():
        months.setdefault(month, []).append(total)
    got = approx.invoice_total_quantiles(spark, path).collect()
    assert {r["month"] for r in got} == set(months)
    for r in got:
        values = sorted(months[r["month"]])
        n = len(values)
        assert r["invoice_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0) + 1e-9 or \
                any(abs(k - target) <= 0.01 * n for k in ranks), (r["month"], col)


def test_distinct_customers_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT CAST(invoice_ts AS DATE), COUNT(DISTINCT customer_id) FROM invoices "
        "WHERE invoice_ts IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> 0 GROUP BY 1").fetchall())
    got = approx.approx_daily_distinct_customers(spark, sf001).collect()
    assert {r["day"] for r in got} == set(exact)
    for r in got:
        assert abs(r["distinct_customers"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_heavy_hitters(spark, sf001):
    con = duck(sf001)
    n = con.execute("SELECT COUNT(*) FROM invoice_lines").fetchone()[0]
    shares = dict(con.execute("SELECT product_id, COUNT(*) FROM invoice_lines WHERE product_id IS NOT NULL "
                              "GROUP BY 1").fetchall())
    got = {r["product_id"]: r["share_estimate"] for r in approx.approx_top_products(spark, sf001).collect()}
    for pid, c in shares.items():
        if c / n >= 0.01:
            assert pid in got
        if c / n < 0.009:
            assert pid not in got
    for pid, s in got.items():
        assert abs(s - shares[pid] / n) <= 0.001


@pytest.mark.parametrize("folder", ["sf001"])
def test_forecast_beats_mean_baseline_on_held_out_december(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    forecast = approx.product_demand_forecast(spark, path).collect()
    products = {r["product_id"] for r in forecast}
    assert len(forecast) == len(products) * 31 and all(r["forecast_qty"] >= 0 for r in forecast)
    actual = dict(((p, d), float(q)) for p, d, q in con.execute(
        "SELECT l.product_id, CAST(i.invoice_ts AS DATE), SUM(COALESCE(l.qty, 0)) FROM invoice_lines l "
        "JOIN invoices i ON i.invoice_id = l.invoice_id WHERE i.invoice_ts >= TIMESTAMP '2025-12-01' "
        "AND i.invoice_ts < TIMESTAMP '2026-01-01' AND l.product_id IS NOT NULL GROUP BY 1, 2").fetchall())
    base = dict((p, float(q) / 91) for p, q in con.execute(
        "SELECT l.product_id, SUM(COALESCE(l.qty, 0)) FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id "
        "WHERE i.invoice_ts >= TIMESTAMP '2025-09-01' AND i.invoice_ts < TIMESTAMP '2025-12-01' GROUP BY 1").fetchall())
    ours = sum(abs(r["forecast_qty"] - actual.get((r["product_id"], r["day"]), 0.0)) for r in forecast)
    baseline = sum(abs(base.get(r["product_id"], 0.0) - actual.get((r["product_id"], r["day"]), 0.0)) for r in forecast)
    assert ours <= baseline
