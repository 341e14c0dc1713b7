"""Readers and writers: named tables, landed files, the event log, partitions and sinks."""
