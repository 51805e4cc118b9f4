"""Nested invoice documents: one row per invoice with its lines and payments as sorted arrays.

Children are grouped per invoice before the join (one shuffle of lines and one of payments by invoice id, which
is never hot), so each invoice meets exactly one row per child table; an invoice without children gets empty
lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.joins import shuffled_join, spread_join
from shopledger.operators.listings import SUMMARY_COLUMNS


def _nested(children: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Per invoice_id, the sorted list of child structs (the first field is the sort key)."""
    return children.groupBy("invoice_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def _attach(headers: DataFrame, nested: DataFrame, name: str) -> DataFrame:
    empty = F.array().cast(nested.schema[name].dataType)
    return shuffled_join(headers, nested, "invoice_id", "left").withColumn(name, F.coalesce(F.col(name), empty))


def invoice_documents(invoices: DataFrame, lines: DataFrame, payments: DataFrame,
                      ids: DataFrame | None = None) -> DataFrame:
    """Invoice summary, discount % and tax type, with every line (id, product, barcode, qty, rate, cost, margin,
    discount, VAT, total) and every payment (id, mode, amount, time), each list in id order. ``ids`` (column
    invoice_id) limits the documents; by default every invoice has one."""
    headers = invoices.select(*SUMMARY_COLUMNS, "discount_pct", "tax_type")
    if ids is not None:
        headers, lines, payments = (t.join(ids.select("invoice_id").distinct(), "invoice_id", "left_semi")
                                    for t in (headers, lines, payments))
    line_fields = ["line_id", "product_id", "barcode", "qty", "sales_rate", "purchase_rate", "margin", "discount_pct",
                   "discount", "vat_pct", "vat", "total_amount"]
    pay_fields = ["payment_id", "payment_mode", "amount", "payment_ts"]
    docs = _attach(headers, _nested(lines, line_fields, "lines"), "lines")
    return _attach(docs, _nested(payments, pay_fields, "payments"), "payments")


def sale_documents(invoices: DataFrame, lines: DataFrame, payments: DataFrame, products: DataFrame,
                   ids: DataFrame | None = None) -> DataFrame:
    """The sales screen's document: like ``invoice_documents`` plus currency, exchange rate and open id; lines
    carry the product's name and code instead of barcode, discount and VAT, and lines whose product is missing
    from the catalogue are left out; payments carry their reference."""
    headers = invoices.select(*SUMMARY_COLUMNS, "discount_pct", "tax_type", "currency_code", "exchange_rate",
                              "open_id")
    if ids is not None:
        headers, lines, payments = (t.join(ids.select("invoice_id").distinct(), "invoice_id", "left_semi")
                                    for t in (headers, lines, payments))
    named = spread_join(lines, products.select("product_id", "product_name", "product_code"), "product_id", "line_id")
    line_fields = ["line_id", "product_id", "product_name", "product_code", "qty", "sales_rate", "purchase_rate",
                   "margin", "total_amount"]
    pay_fields = ["payment_id", "payment_mode", "amount", "payment_ts", "payment_ref"]
    docs = _attach(headers, _nested(named, line_fields, "lines"), "lines")
    return _attach(docs, _nested(payments, pay_fields, "payments"), "payments")
