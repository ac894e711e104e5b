"""Structured Streaming over arriving order headers."""
