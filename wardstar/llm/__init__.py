"""Corpus preparation for language model training: filtering, deduplication, tokenization and vector search.

Operators take a DataFrame of documents with the columns `doc_id` (long) and `text` (string). Those that return
documents pass all other columns through, regardless of name; those that return reports read only their documented
columns. Empty input produces empty output. Texts are never truncated, and memory use scales with text size.
Each operator documents how it handles nulls, ties and duplicate rows.
"""
