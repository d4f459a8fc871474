"""pricelens: daily asset-price analytics as Spark DataFrame jobs.

The package turns landed market-data payloads into a clean daily price panel,
checks its quality, loads a star schema with keyed upserts, computes returns,
rolling volatility, benchmark correlation and relative performance, and writes
the reports built on them.  Every operator is a ``DataFrame -> DataFrame``
function made of Spark's own joins, aggregates and windows.
"""

__version__ = "0.1.0"
