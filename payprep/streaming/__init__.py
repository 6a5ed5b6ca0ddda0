"""Structured Streaming jobs over the payment feed and the export folder."""
