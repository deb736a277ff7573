"""Readers that load tables, captured feed text and polled pages into DataFrames."""
