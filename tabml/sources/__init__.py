"""Readers for the raw export line tables and the typed tables, and the CSV and model sinks."""
