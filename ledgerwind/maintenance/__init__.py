"""Maintenance jobs that update, compact and deduplicate stored datasets."""
