"""Spark jobs that load, maintain and report on payment disclosures and temperature feeds."""

__version__ = "0.2.0"
