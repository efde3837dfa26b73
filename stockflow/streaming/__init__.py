"""Structured Streaming jobs: the raw event archive and continuously updated metric tables."""
