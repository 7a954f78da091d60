"""Score documents by masked pseudo-likelihood (Salazar, Liang, Nguyen and Kirchhoff, 2020)."""

from stridemill.llm.language_model.scoring import MaskedLanguageModel

__all__ = ["MaskedLanguageModel"]
