"""Readers and writers for the mail tables, JSON-lines logs and corpora."""
