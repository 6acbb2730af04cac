"""Structured Streaming jobs over history rows arriving in capture order."""
