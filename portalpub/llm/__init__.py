"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables (``documents``, ``pages``, ``benchmark``, ``embeddings``,
``labels``). Nothing else in the library imports this subpackage.
"""
