"""Readers and writers: files, databases, catalog tables and line-oriented text formats."""
