"""Readers and writers for files, document collections and catalog tables."""
