"""Readers and writers for job input and output files."""
