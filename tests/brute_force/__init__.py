"""Slow, pure-Python reference implementations of queries that have no SQL. Only word lists are shared with the library.

Each module mirrors one in ``carelake.queries``. A function named after a query takes :class:`Tables` and yields
that query's expected rows as tuples.
"""
