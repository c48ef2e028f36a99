"""Operators that prepare text corpora for training language models. No other part of the library depends on them."""
