"""Operators for preparing text corpora and chat data for language-model training."""
