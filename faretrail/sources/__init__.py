"""Readers, report sinks and atomically replaced stored tables."""
