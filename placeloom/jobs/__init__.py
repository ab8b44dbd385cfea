"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables and returns the DataFrame it computes.  They are the library's entry
points for one-off reports; ``placeloom.plans`` holds the runs that write
their outputs."""
