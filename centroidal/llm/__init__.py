"""Operators that clean and compose text corpora for language-model training."""
