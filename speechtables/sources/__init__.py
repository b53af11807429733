"""Readers and writers for the archive's tables and file formats."""
