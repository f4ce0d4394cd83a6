"""Structured Streaming jobs over the call log and the event log."""
