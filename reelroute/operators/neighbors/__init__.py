"""Nearest-neighbour search and the classifiers built on it."""
