"""Column-expression builders shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of built-in Spark
expressions, so the operators that use them stay inside whole-stage codegen
and never call Python per row.
"""
