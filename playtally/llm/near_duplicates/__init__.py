"""Near-duplicate detection using an exact Jaccard join on word shingles with adaptive prefix filtering.

`prefixes` sorts each document's shingles and selects its prefix, `matching` compares two tiles of
documents, and `join` generates the candidate tile pairs and groups their links into connected components.
"""
