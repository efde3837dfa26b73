"""DataFrame -> DataFrame operators over the event log and its side tables."""
