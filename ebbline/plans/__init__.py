"""Batch jobs. Each takes a Spark session and a data directory and returns a DataFrame.

Options are keyword arguments. Jobs that write tables take ``out_dir``, which defaults to a
scratch directory. Month ranges include ``start`` and exclude ``end``.
"""
