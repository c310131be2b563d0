"""Readers for accounting tables, feeds, work lists and files, and writers for job output."""
