"""Structured Streaming jobs that keep reports current as log rows arrive."""
