"""anemo: cleaning and anomaly analytics for fleet sensor telemetry on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``anemo.operators``)
built only from Spark's built-in expressions, a few column helpers
(``anemo.functions``), readers for landed data (``anemo.sources``), composed jobs
that read a folder of tables and return a result (``anemo.plans``) and Structured
Streaming jobs (``anemo.streaming``).
"""

__version__ = "0.1.0"
