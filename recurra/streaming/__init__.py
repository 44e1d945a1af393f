"""Structured Streaming jobs over usage reports."""
