"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ...) or pages (``page_id``, ``url``); ``queries`` binds them to the
tables of a data folder with production parameters.
"""
