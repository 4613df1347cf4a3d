"""Readers for Parquet feeds, text files, topics, generated rows and user-defined stores."""
