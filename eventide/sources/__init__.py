"""Readers: Parquet tables, text lines, generators and the message bus."""
