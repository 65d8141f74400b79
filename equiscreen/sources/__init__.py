"""Readers of the raw tables and writers of the published files."""
