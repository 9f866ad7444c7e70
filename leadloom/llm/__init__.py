"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, packing, search.

Operators take and return DataFrames; ``leadloom.llm.queries`` applies them to stored tables.
"""
