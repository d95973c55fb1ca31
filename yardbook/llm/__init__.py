"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in, DataFrames
out) and, beside it, the job that runs it over a folder of tables.
"""
