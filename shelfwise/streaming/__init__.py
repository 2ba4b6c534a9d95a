"""Structured Streaming jobs over sales order lines arriving in load order."""
