"""Language-model scoring by context-tree weighting."""

from duelrank.llm.lm.scoring import score_texts

__all__ = ["score_texts"]
