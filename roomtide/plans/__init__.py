"""Batch jobs, grouped by subject.

A job is a function that takes a SparkSession and a data directory. It reads the stored tables and
passes them to transformations in the same module, which you can also call on your own DataFrames.
Jobs that write output take an ``out_dir``, which defaults to a scratch directory.
"""
