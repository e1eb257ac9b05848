"""Operators for preparing text corpora: deduplication, tokens, languages, secrets, licences and scoring."""
