"""Structured Streaming jobs over the payment and weather topics."""
