"""Readers and writers for files, stored datasets, message topics and versioned tables."""
