"""Readers and writers of the service tables, files and stored results."""
