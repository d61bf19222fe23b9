"""Operators for preparing language-model training text with Spark.

Each module holds one operator; :mod:`marketlens.llm.queries` applies them to
the tables of a data folder.
"""
