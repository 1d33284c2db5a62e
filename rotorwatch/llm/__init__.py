"""Operators that prepare text corpora and their embeddings for language model training.

The operators take and return DataFrames, and look up their inputs by the column names ``doc_id``,
``text``, ``source``, ``url``, ``vec_id`` and ``embedding``. Extra columns never cause conflicts,
regardless of their names; an output column replaces any existing column with the same name.
"""
