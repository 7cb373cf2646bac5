"""Near-duplicate detection with bottom-k MinHash sketches, verified by exact Jaccard similarity of word shingles."""

from orderlake.llm.near_dedup.groups import drop_near_duplicates, near_duplicate_groups
from orderlake.llm.near_dedup.sketches import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_groups"]
