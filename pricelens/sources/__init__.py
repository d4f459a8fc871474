"""Readers of the landed tables, provider-payload parsers, generated series and file sinks."""
