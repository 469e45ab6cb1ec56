"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain functions over DataFrames, and one
``run_*(spark, base)`` job that applies it to a whole table below ``base``.
Nothing else in the library imports this package.
"""
