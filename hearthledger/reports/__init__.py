"""Reports built on the household model.

Each report takes a SparkSession, the source extract directory and the settings, and returns a DataFrame.
"""
