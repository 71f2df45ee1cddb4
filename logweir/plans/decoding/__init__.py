"""Decode topic messages into validated, deduplicated records."""
