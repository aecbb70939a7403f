"""Structured Streaming jobs that consume the CDC topics and heartbeats."""
