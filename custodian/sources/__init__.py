"""Declared schemas, readers and writers of the custody tables."""
