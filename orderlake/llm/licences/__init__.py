"""Detect licence notices in documents with a trained paragraph classifier, verified against known licence texts."""

from orderlake.llm.licences.scanner import LicenceScanner, summarise_licences
from orderlake.llm.licences.training import train_licence_scanner

__all__ = ["LicenceScanner", "summarise_licences", "train_licence_scanner"]
