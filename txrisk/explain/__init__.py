"""Model explainability: exact feature attributions, decision reasons and local surrogate models."""
