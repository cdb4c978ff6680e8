"""Spark-native ledger of prediction-market order fills.

The package decodes landed on-chain ``OrderFilled`` logs, normalises market
metadata from landed listing pages and token-lookup responses, loads both
incrementally into Parquet, and joins them into a ``trades`` table that the
analytical recipes and data-health reports read.

Layout:

* ``functions`` -- column expressions: contract constants, 256-bit hex words,
  lenient JSON typing.
* ``sources`` -- explicit-schema scans of the landed tables.
* ``operators`` -- decoding, metadata normalisation, keyed merges, trades.
* ``plans`` -- analytical recipes and data-health reports over trades.
* ``jobs`` -- batch loads that write tables (fills, markets, trades, exports).
* ``streaming`` -- Structured Streaming loads and live aggregates.
* ``ledger`` -- one object wiring the landed tables to all derived DataFrames.
"""

__version__ = "0.1.0"
