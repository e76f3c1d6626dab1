"""Readers and writers: raw tables with declared schemas, payload parsing, sinks."""
