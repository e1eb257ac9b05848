"""Structured Streaming forms of request scoring and weekly drift."""
