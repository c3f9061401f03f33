"""Operators for preparing text corpora: tokenizing, filtering, deduplication
and search, all run by Spark over whole tables."""
