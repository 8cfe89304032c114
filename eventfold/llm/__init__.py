"""Operators for preparing text corpora: quality and toxicity scores, exact and near
duplicates, personal data, quality rules, tokenization, sharding and packing.

Each operator takes a DataFrame with ``doc_id`` and ``text`` (some also ``lang`` and
``source``), ignores all other columns, and reads a null text as an empty one.
"""
