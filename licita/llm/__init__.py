"""Preparing text for language-model training: extraction, filtering, deduplication,
secret scanning, tokenisation and packing of document collections."""
