"""Structured Streaming queries. Each takes a streaming DataFrame and the tables it writes to."""
