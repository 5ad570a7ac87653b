"""Readers and writers for tables, CSV uploads, predictions and reports."""
