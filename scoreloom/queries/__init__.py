"""Predefined queries over the bank's tables. Each takes a SparkSession and the folder containing the tables."""
