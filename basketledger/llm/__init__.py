"""Operators that prepare web-scale text corpora for language-model training."""
