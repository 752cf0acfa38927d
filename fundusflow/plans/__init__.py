"""End-to-end jobs: each reads the input tables from a folder and returns (or writes) its result.

Every job function takes ``(spark, tables_dir, **parameters)``; the command line runs the same
functions with input and output folders as arguments.
"""
