"""Model explainability: split gain, Shapley values and permutation importance."""
