"""Readers and writers for data folders, export files, CSV, databases and the table store."""
