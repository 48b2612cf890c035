"""Structured Streaming jobs that consume the live feed log and newly downloaded archives."""
