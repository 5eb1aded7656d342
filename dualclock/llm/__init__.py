"""Preparation of text corpora for language-model training: quality, extraction, deduplication, mixing and tokens."""
