"""Structured Streaming jobs for incoming export lines and the revision feed."""
