"""Detect benchmark items in documents, including variants with substituted numbers, names and units."""

from orderlake.llm.decontamination.leaks import (
    Leaks,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

__all__ = ["Leaks", "drop_contaminated", "find_leaks", "flag_contaminated"]
