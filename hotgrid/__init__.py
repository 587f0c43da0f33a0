"""Spatial range, distance and space-time hot-spot queries on Spark DataFrames."""
