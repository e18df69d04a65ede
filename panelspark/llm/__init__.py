"""Operators that turn a web crawl into training data for language models.

Each module defines one operator, which takes DataFrames and column names. ``jobs`` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""
