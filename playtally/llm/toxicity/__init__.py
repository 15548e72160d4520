"""Toxicity scoring with a clause-level weighted finite-state grammar.

`transducers` composes and evaluates the transducers, `grammar` defines them, and `classifier` learns the
insult lexicon and score calibration from labelled documents and applies both to a corpus.
"""
