"""Readers and writers for input tables, text files and stored results."""
