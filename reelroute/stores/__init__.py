"""Persistent Parquet tables that jobs write to incrementally. Interrupted or retried writes never corrupt them."""
