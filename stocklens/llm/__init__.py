"""Preparation of text corpora for language-model training.

Every operator takes a ``documents(doc_id, text, ...)`` or ``pages(page_id, url, html)``
table of any size, treats a null text as empty and returns a DataFrame.
"""
