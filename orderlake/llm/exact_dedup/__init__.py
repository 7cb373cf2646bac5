"""Exact deduplication against a persistent cuckoo filter index that supports inserts and deletes."""

from orderlake.llm.exact_dedup.index import ContentIndex

__all__ = ["ContentIndex"]
