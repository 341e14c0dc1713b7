"""Structured Streaming jobs over landed files.

Every job reads a folder of landed Parquet files as a stream, keeps its
progress in a checkpoint folder and writes to sinks that survive restarts
without losing or repeating output: file sinks (exactly once through their
metadata log) or ``foreachBatch`` writes that overwrite the output of their
own batch ID.  ``run_available`` processes what has arrived and stops, as a
scheduled run does; the same query definitions run continuously with a
processing-time trigger.
"""
