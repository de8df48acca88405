"""Exact Jaccard similarity self-join of documents on their word shingles.

Implements the partition-based method of Deng, Li, Wen and Feng (2015). ``segments`` partitions sets into signatures,
``candidates`` selects the cheapest ones to probe, ``verify`` compares the texts, and ``join`` exposes the operators.
"""
