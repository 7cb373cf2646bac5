"""Exact substring deduplication: remove long repeated passages from a corpus using word-level suffix automata."""

from orderlake.llm.substring_dedup.spans import (
    remove_repeated_spans,
    remove_spans,
    repeated_spans,
)

__all__ = ["remove_repeated_spans", "remove_spans", "repeated_spans"]
