"""Preparation of language-model training data with Spark.

Operators over tables of documents, conversations and vectors: removal of toxic
text, near copies, benchmark passages, credentials and personal data, token
counts, packing into training sequences, chat formatting and vector search.
Nothing else in the library imports this package.

Each operator takes DataFrames and parameters.  ``jobs`` holds the jobs of the
form ``job(spark, folder)`` that run them on a folder of Parquet tables.
"""
