"""tradewell: Spark-native processing of trade and credit events.

The package is a library of ``DataFrame -> DataFrame`` operators for an
event system that receives trades and credit decisions: it validates
events against declared rule sets, routes and quarantines them by content,
enriches trades with reference data, keeps processed-trade state, and
computes daily instrument and trader summaries, data-quality checks,
replay and retention labels.  Every operator is built from Spark SQL
expressions so Catalyst can push filters and prune columns, and each one
works on batch DataFrames and, where it makes sense, on streaming ones.

Layout
------
``functions``  column-expression builders (time parsing, JSON, rules, patterns)
``sources``    readers and writers (landed files, event log, partitions, streams)
``operators``  the operators, grouped by concern
``plans``      jobs that read named tables from a folder and compose operators
``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
