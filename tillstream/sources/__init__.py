"""Readers and decoders for change logs, broker messages and CSV exports."""
