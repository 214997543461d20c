"""Structured Streaming jobs over the daily keyword report."""
