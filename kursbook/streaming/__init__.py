"""Structured Streaming jobs: the same loads driven by files as they land."""
