"""Short example jobs that each demonstrate one building block on the standard tables.

Use them as a starting point for new jobs. Each takes a SparkSession and a data directory.
"""
