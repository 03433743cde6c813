"""Structured Streaming versions of the sales and web-event feeds."""
