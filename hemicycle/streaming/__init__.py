"""Structured Streaming jobs over the feed of new speeches and corrections."""
