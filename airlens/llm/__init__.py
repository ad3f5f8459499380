"""Operators that prepare text collections for training language models.

Each module holds one operator over a DataFrame of documents, the helpers it
needs and a job that applies it to a folder of tables.
"""
