"""Idempotent batch jobs. Each reads stored tables and writes the next layer."""
