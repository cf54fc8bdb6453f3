"""Structured Streaming jobs over the restaurant topic folder and the index folder."""
