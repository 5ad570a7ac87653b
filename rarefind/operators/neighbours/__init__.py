"""Euclidean nearest-neighbour search, either exact or approximate with measured recall."""

__all__ = []
