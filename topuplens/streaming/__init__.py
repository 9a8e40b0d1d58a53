"""Structured Streaming jobs over the bus log.

- :mod:`topuplens.streaming.ledgered` adds each micro-batch's totals to plain tables and
  remembers which offsets it counted, so redelivered records and repeated batches change
  nothing and late records always count.
- :mod:`topuplens.streaming.orders` keeps one state per order.
- :mod:`topuplens.streaming.stateful` lets Spark's state store hold the aggregation.
"""
