"""Retail sales and inventory analytics on Spark.

The package turns a shop chain's ledger (invoices, lines, payments), its catalogue and its stock into
reports, checks and postings. Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver except the small control values of the stock-allocation loop.

Layout:
  sources/    typed table readers, the sale-document reader and the sinks
  functions/  column expressions shared by operators (text keys, tenders, periods, money)
  operators/  the building blocks: sales, tenders, profit, inventory, listings, posting, ...
  plans/      composite one-row reports built from several operators (dashboards)
  streaming/  Structured Streaming jobs (live aggregates, continuous sale posting)
  jobs/       ready-to-run jobs over a folder of tables, with their default parameters
"""

__version__ = "0.1.0"
