"""Continuous jobs over the order-status event feed (Structured Streaming)."""
