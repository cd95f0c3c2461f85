"""Incremental and continuous loading with Structured Streaming."""
