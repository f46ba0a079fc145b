"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and, at its end,
a job function taking ``(spark, tables_dir)`` that applies the operator to a
whole table and returns one result row per document, page or query.
Nothing else in the library imports this package.
"""
