"""Operators that prepare text corpora for training language models.

Each operator is a function of DataFrames. Rows are documents (``doc_id``,
``text``), chat turns, web pages or vectors; extra columns are ignored.
"""
