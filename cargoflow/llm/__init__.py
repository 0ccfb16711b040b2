"""Preparation of text corpora for language-model training: filtering, duplicates, encoding and search."""
