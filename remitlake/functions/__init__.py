"""Column expressions shared by the operators: dates, text, money and hash draws.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none is a Python UDF.
"""
