"""Structured Streaming jobs that incrementally update warehouse tables from the input feeds."""
