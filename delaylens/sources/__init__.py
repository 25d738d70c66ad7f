"""Readers for tables and landed files, incremental ingest and sinks."""
