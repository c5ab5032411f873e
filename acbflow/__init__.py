"""Cost-basis and realized-gain analytics for trading ledgers, built on Spark.

The package reads price history and exchange exports, normalizes them into one
ledger, values every row with strict as-of joins, tracks the moving-average
adjusted cost base (ACB) of each pool in exact decimal arithmetic, and reports
realized gains per sale and per year in USD and CAD.

Layout:

* ``functions`` – column helpers (text cleaning, number and time parsing, exact money math).
* ``sources``   – fixed-schema readers for tables and native export files, load rejects.
* ``operators`` – DataFrame-to-DataFrame building blocks (prices, as-of join, venues,
  valuation, cost-base scan, reports).
* ``plans``     – ready-made jobs taking ``(spark, data_dir)``; one per supported query.
* ``streaming`` – Structured Streaming jobs that keep stored tables current.
"""

__version__ = "0.1.0"

import sys as _sys

# Ship the package's Python functions (the cost-base scan, Arrow helpers) to
# executors by value, so Python workers need no installed copy of the package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
