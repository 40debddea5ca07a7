"""Corpus preparation for LLM training: filtering, deduplication, scoring, tokenization and sharding.

Every operator takes and returns DataFrames. Operators that add columns overwrite input columns with the same name and
leave all other columns unchanged.
"""
