"""Bank ledger analytics on Spark.

Loads delimited bank files into typed tables, turns double-entry postings into
daily account turnovers at point-in-time exchange rates, rolls account
balances forward day by day, and builds the monthly regulatory turnover sheet
(form 101), with idempotent per-slice refreshes, CSV exchange and an audit log.

Layout:

* ``ledgerwise.schemas``   declared table schemas and constants
* ``ledgerwise.functions`` column expressions (money, dates, ledger keys)
* ``ledgerwise.operators`` pure DataFrame -> DataFrame building blocks
* ``ledgerwise.sources``   table, CSV, JDBC and audit-log I/O
* ``ledgerwise.plans``     jobs that read, compute, write slices and log
* ``ledgerwise.streaming`` the turnover mart maintained from a posting stream
"""

__all__ = ["schemas"]
