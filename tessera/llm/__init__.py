"""Operators for preparing text corpora: quality, duplicates, language, leaks,
secrets, toxicity, model-based scores, token counts, URL lists and packing."""
