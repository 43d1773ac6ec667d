"""ratewise: exchange-rate time-series analytics as Spark DataFrame operators.

Every operator is a function from DataFrames to a DataFrame. Readers and
writers live in ``ratewise.sources`` and ``ratewise.sinks``; composed jobs
live in ``ratewise.plans``; streaming ingest lives in ``ratewise.streaming``.
"""

__version__ = "0.1.0"
