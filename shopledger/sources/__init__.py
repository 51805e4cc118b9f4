"""Readers and writers: typed table scans, sale documents, and sinks."""

from shopledger.sources.tables import TABLE_SCHEMAS, Ledger, read_table, stream_table

__all__ = ["TABLE_SCHEMAS", "Ledger", "read_table", "stream_table"]
