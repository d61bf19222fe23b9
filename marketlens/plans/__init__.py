"""Reporting queries and whole jobs over the marketplace tables.

Each query is a function ``(tables) -> DataFrame`` over
:class:`marketlens.sources.Tables`; :mod:`marketlens.plans.catalog` adapts them
to ``(spark, base_path)`` callables.
"""
