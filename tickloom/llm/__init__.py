"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, web pages or conversations; the
queries in ``queries`` apply them to whole tables.
"""
