"""Operators that prepare text and embeddings for training language models.

Each module holds one operator as a function of DataFrames, and a query
function of (spark, tables_dir) that applies it to its whole table.
"""
