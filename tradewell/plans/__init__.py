"""Jobs: each reads the tables it needs from a folder and composes operators.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
tables as ``<name>.parquet``, plus keyword parameters with the defaults a
daily run uses, and returns a DataFrame.
"""
