"""Readers and writers for input tables, image files, result tables, databases and message topics."""
