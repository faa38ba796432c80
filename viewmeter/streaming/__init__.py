"""Structured Streaming jobs that keep metric tables up to date."""
