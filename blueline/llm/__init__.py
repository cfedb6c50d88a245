"""Operators for preparing text, vectors and web archives as model training data."""
