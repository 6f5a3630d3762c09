"""Preparation of text corpora for training language models.

Every module holds one operator on a table of documents, pages or vectors:
scoring, deduplication, mixing, packing, search and archive conversion.
``corpus_pipeline.py`` chains five of them.
"""
