"""Structured Streaming jobs that keep the contracts table current as feeds land."""
