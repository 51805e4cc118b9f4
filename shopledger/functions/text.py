"""Text keys and searches.

The ledger was kept in a database whose string comparisons ignore case and trailing blanks, while the
point-of-sale client trims every kind of white space before storing a value. These helpers state both rules
once so that every operator compares text the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the client's trim removes it: tab, line feed, vertical tab, form feed, carriage return,
# next line (U+0085) and every Unicode separator (spaces including no-break spaces, line and paragraph
# separators).
_WS = r"[\s\p{Z}\x{85}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of every kind (``trim`` only removes the space character)."""
    return F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")


def is_blank(col: Column) -> Column:
    """NULL, empty, or only white space."""
    return col.isNull() | (strip_ws(col) == "")


def ledger_key(col: Column) -> Column:
    """Comparison key of the ledger's text keys (numbers, barcodes, user ids): case and trailing blanks ignored."""
    return F.rtrim(F.lower(col))


def mode_key(col: Column) -> Column:
    """A payment mode lower-cased with leading and trailing spaces removed; tabs and no-break spaces stay."""
    return F.lower(F.trim(col))


def clean_key(col: Column) -> Column:
    """A category or flag: white space of every kind trimmed, then lower-cased."""
    return F.lower(strip_ws(col))


def name_key(col: Column) -> Column:
    """A person's name: lower-cased and trimmed, each inner run of white space as one blank."""
    return F.lower(F.regexp_replace(strip_ws(col), f"{_WS}+", " "))


def like_literal(term: str) -> str:
    """A search term as a LIKE pattern body: '%' and '_' stay wildcards, brackets are literal, and a
    backslash (the pattern escape) matches itself."""
    return term.replace("\\", "\\\\")


def contains_ci(col: Column, term: str) -> Column:
    """Case-insensitive containment with LIKE wildcards in the term; NULL never matches."""
    return F.coalesce(col.ilike(f"%{like_literal(term)}%"), F.lit(False))


def any_contains_ci(cols: list[Column], term: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | contains_ci(c, term)
    return cond
