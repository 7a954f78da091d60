"""Fit, compare and apply clustering models."""
