"""Structured Streaming jobs: request scoring and daily prediction counts."""
