"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``,
``text``) or embeddings, plus a thin job ``f(spark, folder)`` that runs it on
the tables of a folder. Nothing outside this package imports it.
"""
