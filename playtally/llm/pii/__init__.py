"""PII detection using regular expressions and a semi-Markov conditional random field.

`patterns` matches fixed-format PII. `segments` generates other candidate spans and their features,
`semi_crf` selects among them, `surrogates` generates labelled training examples, and `detection` runs
the pipeline on a corpus.
"""
