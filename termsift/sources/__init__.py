"""Readers and writers: declared-schema tables, JSON lines, stopword files, reports."""
