"""Operators that prepare training text: deduplication, extraction, filtering,
tokenization, formatting and scoring over tables of any size.

Every operator takes DataFrames and column names and returns a DataFrame.  The
texts stay on the executors; intermediate tables go to the shared folder named
by ``spark.checkpoint.dir``.
"""
