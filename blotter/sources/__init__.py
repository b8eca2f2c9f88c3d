"""Readers and writers for the paginated portal API, JSON Lines, CSV, Parquet stages and input tables."""
