"""remitlake: payment-gateway batch and streaming jobs as Spark DataFrame operators.

The package loads daily bank feeds into a versioned bank master, records payment
and notification requests in bulk, routes each day's payments by outcome, builds
per-bank totals and detail reports, keeps an error log, and generates repeatable
synthetic requests at any scale.  Every operator is a function from DataFrames to
DataFrames; reading and writing live in ``remitlake.sources``.
"""

__version__ = "0.1.0"
