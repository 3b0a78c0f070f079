"""Readers: export line tables, export file trees, feedback CSV and the keyed store."""
