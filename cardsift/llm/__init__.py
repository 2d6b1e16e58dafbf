"""Prepare text corpora for language-model training: filtering, deduplication, scoring, mixing and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators follow these conventions:

- Null text is treated as an empty string.
- ``doc_id`` is the document key. Rows with the same key are duplicates, and rows with a null key are dropped.
- Extra columns may have any name. Operators ignore them, or pass them through unchanged where documented.
- An empty corpus produces an empty result with the usual output schema.

Nothing else in the library imports this package.
"""
