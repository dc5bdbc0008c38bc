"""Structured Streaming jobs over the ratings log and score requests."""
