"""Structured Streaming jobs that score incoming rows and keep training inputs up to date."""
