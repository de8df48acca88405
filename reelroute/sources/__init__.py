"""Readers and writers: raw text formats, tab-separated reports, centroid files and dataset tables."""
