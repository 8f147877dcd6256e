"""Readers and writers: config documents, JSON files, the page archive, catalog tables."""
