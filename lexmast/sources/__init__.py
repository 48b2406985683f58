"""Readers and writers for text files, CSV files and persisted tables."""
