"""Operators for preparing language-model training data from document tables.

Each module holds one operator that takes DataFrames and returns a DataFrame,
and a ready-to-run job of (spark, data_dir) that applies it to a whole table.
"""
