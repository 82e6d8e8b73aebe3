"""Deduplicate passages that repeat across documents, using suffix sorting."""

from duelrank.llm.repeats.removal import find_repeats, remove_repeats

__all__ = ["find_repeats", "remove_repeats"]
