"""Preprocessing, boosted trees, scoring and the model registry."""
