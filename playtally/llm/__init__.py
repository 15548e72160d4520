"""Prepare text, such as chat, reviews and forum posts, as training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. All operators treat null text as empty.
Columns that an operator does not use are ignored or passed through, regardless of their names.
Nothing else in playtally depends on this package.
"""
