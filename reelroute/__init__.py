"""Spark jobs for movie ratings, flight connections, word counts, nearest neighbours and k-means."""

__version__ = "0.1.0"
