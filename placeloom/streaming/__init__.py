"""Structured Streaming jobs that keep directory tables current as input lands."""
