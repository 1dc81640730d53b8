"""Structured Streaming jobs that keep the sales extract and customer activity current."""
