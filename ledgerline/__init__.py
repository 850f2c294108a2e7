"""Spark-native order, inventory and quoting analytics for a paper-supply sales desk.

The package turns the desk's raw tables (price list, inventory, an append-only
ledger, structured order lines, free-text requests and the quote history) into
answers computed as Spark DataFrame and Structured Streaming jobs:

* ``functions`` - column expressions shared by many jobs (date parsing, lead
  times, money rounding, text rules).
* ``sources`` - typed readers of the input tables and the table store that
  jobs write to.
* ``operators`` - DataFrame-to-DataFrame building blocks (ledger counting,
  stock, admission, quoting, settlement, extraction).
* ``plans`` - runnable jobs that read a folder of tables and compose operators.
* ``streaming`` - incremental versions of intake, balances and processing.
"""

__version__ = "0.1.0"
