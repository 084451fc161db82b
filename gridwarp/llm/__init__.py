"""Preparing text for language-model training: filtering, deduplication, scoring, mixing and tokenizing.

Every operator takes a DataFrame with an id and a text column and plans its work as joins,
aggregations and Arrow-batched tasks.  No other part of gridwarp imports this package.
"""
