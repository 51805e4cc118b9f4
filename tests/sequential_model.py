"""A plain sequential model of sale posting, one document at a time, used to check the distributed rounds."""

from __future__ import annotations

import re
from collections import defaultdict

_WS = re.compile(r"^[\s\u0085]+|[\s\u0085]+$")


def strip_ws(s):
    return None if s is None else _WS.sub("", s)


def key(s):
    return None if s is None else s.lower().rstrip(" ")


def invalid(doc):
    if doc["invId"] is None or doc["invId"] <= 0:
        return "invalid_id"
    if not doc["products"]:
        return "no_lines"
    no = doc["invoiceNo"]
    if no is None or strip_ws(no) == "" or not no.startswith("RCT-"):
        return "invalid_number"
    return None


def post_sequentially(docs, invoices, lots, with_numbers=True):
    """Return ({seq: status}, {seq: invoice_id}, {lot key: taken}) for documents in seq order."""
    ledger_ids = {i["invoice_id"] for i in invoices}
    ledger_numbers = {key(i["invoice_no"]) for i in invoices if i["invoice_no"] is not None}
    variants = defaultdict(set)
    for lot in lots:
        if lot["qty"] is None or lot["barcode"] is None:
            continue
        variants[(lot["product_id"], key(lot["barcode"]))].add(
            (lot["product_id"], lot["barcode"], lot["qty"], lot["purchase_rate"], lot["sales_rate"]))
    taken = defaultdict(lambda: 0)
    used = set()
    status, ids = {}, {}
    next_id = max(ledger_ids, default=0)
    for doc in sorted(docs, key=lambda d: d["seq"]):
        reason = invalid(doc)
        if reason is None and doc["invId"] in ledger_ids:
            reason = "duplicate_id"
        number = key(doc["invoiceNo"]) if doc["invoiceNo"] is not None else None
        if reason is None and number in ledger_numbers:
            reason = "duplicate_number"
        if reason is None and with_numbers and number in used:
            reason = "duplicate_number"
        need = defaultdict(lambda: 0)
        if reason is None:
            keys = []
            for line in doc["products"]:
                k = (line["productId"], key(strip_ws(line["barcode"] or "")))
                keys.append(k)
                need[k] += line["quantity"] if line["quantity"] is not None else 0
            if any(len(variants.get(k, ())) > 1 for k in keys):
                reason = "ambiguous_stock"
            elif any(len(variants.get(k, ())) == 0 for k in keys):
                reason = "no_stock_row"
            elif any(taken[k] + q > next(iter(variants[k]))[2] for k, q in need.items()):
                reason = "insufficient_stock"
        if reason is None:
            for k, q in need.items():
                taken[k] += q
            used.add(number)
            next_id += 1
            ids[doc["seq"]] = next_id
            status[doc["seq"]] = "accepted"
        else:
            status[doc["seq"]] = reason
    return status, ids, dict(taken)
