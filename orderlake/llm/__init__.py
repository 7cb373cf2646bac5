"""Prepare text corpora for LLM training: filtering, deduplication, source mixing and tokenization."""
