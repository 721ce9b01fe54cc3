"""Preparing text corpora for language-model training: duplicates, quality, languages, personal data, mixing."""
