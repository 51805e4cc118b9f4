"""Invoice, purchase and directory listings: ranges, searches, newest-first pages and id lookups.

Sorted listings use a global sort (range-partitioned, so it runs in parallel) and top-N pages use
``orderBy().limit()``, which Spark plans as a per-partition top-N followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.money import fill_defaults
from shopledger.functions.periods import Moment, in_closed, on_day, on_days, ts_lit
from shopledger.functions.text import any_contains_ci

SUMMARY_COLUMNS = ["invoice_id", "invoice_no", "invoice_ts", "customer_name", "salesman_name", "grand_total",
                   "tendered", "change_due", "discount"]


def newest_first() -> list[F.Column]:
    """Invoice order of every listing: time descending with NULL last, then id descending."""
    return [F.col("invoice_ts").desc_nulls_last(), F.col("invoice_id").desc()]


CUSTOMER_COLUMNS = ["customer_id", "customer_name", "contact_no", "email", "address", "city", "state", "country",
                    "added_ts"]
PURCHASE_COLUMNS = ["purchase_id", "invoice_no", "purchase_ts", "purchase_type", "sub_total", "grand_total",
                    "supplier_name", "product_name", "status"]


def invoice_summaries(invoices: DataFrame) -> DataFrame:
    return invoices.select(*SUMMARY_COLUMNS)


def invoices_between(invoices: DataFrame, start: Moment | None = None, end: Moment | None = None) -> DataFrame:
    """Summaries with start <= invoice_ts <= end (either bound optional), newest first, no row cap."""
    df = invoices
    if start is not None and end is not None:
        df = df.where(in_closed(F.col("invoice_ts"), start, end))
    elif start is not None:
        df = df.where(F.col("invoice_ts") >= ts_lit(start))
    elif end is not None:
        df = df.where(F.col("invoice_ts") <= ts_lit(end))
    return invoice_summaries(df).orderBy(*newest_first())


def search_invoices(invoices: DataFrame, term: str) -> DataFrame:
    """Summaries whose number, customer or salesperson contains ``term`` ignoring case, newest first.

    '%' and '_' in the term are wildcards; brackets are literal. A blank term is an error.
    """
    if term is None or term.strip() == "":
        raise ValueError("a search term is required")
    cond = any_contains_ci([F.col("invoice_no"), F.col("customer_name"), F.col("salesman_name")], term)
    return invoice_summaries(invoices.where(cond)).orderBy(*newest_first())


def recent_invoices(invoices: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` newest summaries (NULL times last), numbered from 1."""
    top = invoice_summaries(invoices).orderBy(*newest_first()).limit(count)
    return top.select(F.row_number().over(Window.orderBy(*newest_first())).cast("int").alias("position"),
                      *SUMMARY_COLUMNS)


def latest_invoices(invoices: DataFrame, first_day: Moment | None = None, last_day: Moment | None = None,
                    limit: int = 1000) -> DataFrame:
    """The ``limit`` highest-id invoices whose date lies in [first_day, last_day] (no filter unless both are
    given), with the sales-list columns and defaults filled."""
    df = invoices
    if first_day is not None and last_day is not None:
        df = df.where(on_days(F.col("invoice_ts"), first_day, last_day))
    cols = SUMMARY_COLUMNS + ["open_id", "currency_code", "exchange_rate", "discount_pct", "tax_type"]
    return fill_defaults(df.select(*cols).orderBy(F.col("invoice_id").desc()).limit(limit))


def latest_purchases(purchases: DataFrame, start: Moment | None = None, end: Moment | None = None,
                     limit: int = 1000) -> DataFrame:
    """The ``limit`` highest-id supplier bills with start <= purchase_ts <= end (no filter unless both)."""
    df = purchases
    if start is not None and end is not None:
        df = df.where(in_closed(F.col("purchase_ts"), start, end))
    return fill_defaults(df.select(*PURCHASE_COLUMNS).orderBy(F.col("purchase_id").desc()).limit(limit))


def matching(df: DataFrame, columns: list[str], term: str | None) -> DataFrame:
    """Rows where any of ``columns`` contains ``term`` ignoring case; every row when the term is empty."""
    if not term:
        return df
    return df.where(any_contains_ci([F.col(c) for c in columns], term))


CUSTOMER_SEARCH_COLUMNS = ["customer_name", "contact_no", "email"]


def directory_page(matches: DataFrame, id_col: str, page: int, page_size: int, columns: list[str]) -> DataFrame:
    """One page of ``matches``, highest id first, with the number of all matches."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    total = matches.agg(F.count(F.lit(1)))
    rows = matches.select(*columns).orderBy(F.col(id_col).desc()).offset((page - 1) * page_size).limit(page_size)
    return fill_defaults(rows, keep_null={"added_ts"}).withColumn("total_matches", total.scalar())


def search_customers(customers: DataFrame, term: str | None = None, page: int = 1, page_size: int = 100) -> DataFrame:
    """A page (id descending) of customers whose name, phone or email contains ``term`` ignoring case, with the
    number of matches; an empty term matches everyone."""
    return directory_page(matching(customers, CUSTOMER_SEARCH_COLUMNS, term), "customer_id", page, page_size,
                           CUSTOMER_COLUMNS)


def customers_by_id(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Directory records of the customers whose id is in ``ids`` (column customer_id); NULL text ''."""
    wanted = customers.join(ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct(),
                            "customer_id", "left_semi")
    return fill_defaults(wanted.select(*CUSTOMER_COLUMNS), keep_null={"added_ts"})


def buyers_on(invoices: DataFrame, day: Moment) -> DataFrame:
    """Distinct customer ids of a day's invoices."""
    return invoices.where(on_day(F.col("invoice_ts"), day)).select("customer_id").distinct()


def invoice_export_rows(invoices: DataFrame) -> DataFrame:
    """Invoice summaries under their exported camelCase names, plus ``invoice_date`` for foldering."""
    return invoices.select(
        F.col("invoice_id").alias("invoiceId"), F.col("invoice_no").alias("invoiceNo"),
        F.col("invoice_ts").alias("invoiceDate"), F.col("customer_name").alias("customerName"),
        F.col("salesman_name").alias("salesmanName"), F.col("grand_total").alias("grandTotal"),
        F.col("tendered"), F.col("change_due").alias("change"), F.col("discount"),
        F.to_date("invoice_ts").alias("invoice_date"))
