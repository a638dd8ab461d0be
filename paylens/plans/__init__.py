"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables and returns the job's result as a DataFrame."""
