"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write data use a new workspace under the shared directory, so they always start from the original
input tables. To persist outputs and stores between runs, call the underlying job with your own workspace.
"""
