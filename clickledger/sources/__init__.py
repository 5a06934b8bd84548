"""Readers and writers for files, databases and the library's own stored tables."""
