"""Structured Streaming jobs over observation files landing in a folder."""
