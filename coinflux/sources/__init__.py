"""Readers and writers: the tick table, the quote topic, snapshots, events."""
