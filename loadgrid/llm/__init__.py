"""Operators that turn crawled documents into training data.

Each module holds one operator over DataFrames; :mod:`loadgrid.llm.jobs` applies
them to a folder of tables. Nothing else in the library imports this package.
"""
