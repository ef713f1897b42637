"""Readers of landed feeds and writers of results."""
