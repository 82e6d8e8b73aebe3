"""Near-duplicate detection using SimHash."""

from duelrank.llm.simhash.groups import drop_near_duplicates, near_duplicate_groups

__all__ = ["drop_near_duplicates", "near_duplicate_groups"]
