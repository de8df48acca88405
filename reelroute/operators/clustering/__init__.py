"""Distributed k-means: iterations, centroid initialisation and evaluation metrics."""
