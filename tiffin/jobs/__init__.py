"""Job entry points. Every job takes a SparkSession and a directory of tables, and returns a DataFrame.

A job that modifies tables also takes an `output_dir`, where it publishes them as a release; without one it is a dry
run. The input is never modified, and the output of one job can be the input of the next.
"""
