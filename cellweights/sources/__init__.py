"""Readers of landed delimited text and names files, and the Parquet sink."""
