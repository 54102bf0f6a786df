"""Batch reports over stored payments and temperature readings."""
