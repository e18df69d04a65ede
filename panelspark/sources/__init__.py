"""Readers and writers: Parquet, CSV, JSON envelopes, named tables and incrementally updated tables."""
