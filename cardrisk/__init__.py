"""Default-risk profiling of a credit-card portfolio on Spark.

Operators take and return DataFrames; see the README for the list of jobs.
"""
