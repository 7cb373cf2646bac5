"""Score documents by masked pseudo-likelihood, using a context-window network trained on the same corpus."""

from orderlake.llm.lm_scoring.model import MaskedModel, train_masked_model
from orderlake.llm.lm_scoring.network import Shape

__all__ = ["MaskedModel", "Shape", "train_masked_model"]
