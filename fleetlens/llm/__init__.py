"""Operators for preparing text corpora for language-model training.

Deduplication, joins of near copies, toxicity scoring, web archives, subword
encoding and counting, URL filtering, vector search and benchmark
decontamination.  Each module holds one operator; ``jobs`` applies them to the
tables of a data folder.
"""
