"""Readers and writers for input tables, interchange formats and persisted results."""
