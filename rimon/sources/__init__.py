"""Readers for the input tables, parsers for stored service replies, and sinks."""
