"""Preparing text corpora and embeddings for training language models.

Every module holds one operator on DataFrames; ``jobs`` holds ready-to-run
jobs ``(spark, tables_dir) -> DataFrame`` over stored tables.
"""
