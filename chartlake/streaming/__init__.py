"""Structured Streaming jobs that keep tables up to date as pages and Bronze rows arrive."""
