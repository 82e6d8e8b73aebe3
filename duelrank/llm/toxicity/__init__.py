"""Toxicity scoring with a weighted finite-state grammar."""

from duelrank.llm.toxicity.learning import fit_toxicity
from duelrank.llm.toxicity.scoring import ToxicityModel, drop_toxic, score_toxicity

__all__ = ["ToxicityModel", "drop_toxic", "fit_toxicity", "score_toxicity"]
