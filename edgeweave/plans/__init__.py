"""Iterative algorithms and whole jobs built from the operators."""
