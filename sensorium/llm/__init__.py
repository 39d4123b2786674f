"""Operators for preparing text corpora: tokenising, near-duplicates,
decontamination, licences, personal data, quality, toxicity, page text and
chat formatting."""
