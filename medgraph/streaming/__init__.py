"""Structured Streaming jobs: live daily revenue and live drug mentions."""
