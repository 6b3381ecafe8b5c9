"""Readers and writers for input tables, trace files, topics and persisted tables."""
