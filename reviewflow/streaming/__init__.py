"""Structured Streaming jobs over the review feed and the landing lines."""
