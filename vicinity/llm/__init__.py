"""Preparing text corpora for language-model training: filters, near-duplicate search, redaction, scoring and layout."""
