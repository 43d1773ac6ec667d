"""Composed datasets and jobs built from the operators."""
