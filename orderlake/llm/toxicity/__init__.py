"""Weakly supervised toxicity scoring with labelling functions, a generative label model and a linear classifier."""

from orderlake.llm.toxicity.classifier import THRESHOLD, ToxicityModel, train_toxicity

__all__ = ["THRESHOLD", "ToxicityModel", "train_toxicity"]
