"""Structured Streaming jobs that update planning metrics as new rows arrive."""
