"""Readers and writers: stored tables, topics and keyed tables."""
