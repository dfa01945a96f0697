"""Reusable DataFrame operators that Spark lacks as one built-in call.

Each operator is a composition of joins, aggregations and window functions
designed so that one very busy key (for example a settlement account that
carries a large share of the ledger) is split over many tasks.
"""
