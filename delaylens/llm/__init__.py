"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and any other
columns); ``jobs`` runs them on the tables of a folder.  Nothing outside this package depends
on it.
"""
