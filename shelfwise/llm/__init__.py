"""Operators for preparing text, page, vector and chat corpora for language models."""
