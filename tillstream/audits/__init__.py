"""Audit reports on change data capture, delivery and data consistency."""
