"""Readers and writers: raw exports, split files, Parquet tables and saved models."""
