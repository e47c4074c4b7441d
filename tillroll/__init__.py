"""tillroll: a PySpark engine for retail invoice data.

It reads raw invoice lines, profiles and validates them, cleans them with an
audit of every rejected row, normalizes them into customer, product, order and
order-line tables, loads those tables incrementally with key and type checks,
and derives customer features, churn scores, weekly demand forecasts and drift
reports. Everything is expressed as DataFrame plans so that Spark can partition,
push down and shuffle the work across a cluster.
"""

__version__ = "0.1.0"
