"""Readers with declared schemas: Parquet tables, tab-separated files, JSON Lines
evaluation documents, image file listings and TFRecord shards."""
