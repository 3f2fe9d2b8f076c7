"""The jobs: plain ``DataFrame -> DataFrame`` functions over trip tables.

Each module groups jobs by subject.  A job that has a straightforward
statement in SQL keeps that statement next to it (``*_SQL`` constants) as an
independent definition of its result, written for DuckDB over tables
registered under their own names.
"""
