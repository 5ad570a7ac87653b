"""Models and feature transformers that are fitted on training data, saved and applied later."""
