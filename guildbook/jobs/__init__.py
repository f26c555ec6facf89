"""Batch job entry points that read from paths and write tables. Each is safe to interrupt and restart."""
