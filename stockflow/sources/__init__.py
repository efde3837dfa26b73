"""Readers and writers: JSON Lines, topic messages, snapshot CSV and metric tables."""
