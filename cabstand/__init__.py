"""Taxi trip analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations,
``sources`` readers and writers, ``plans`` batch jobs and ``streaming`` streaming jobs.
"""

from cabstand.period import DEFAULT_PERIOD, Period

__all__ = ["DEFAULT_PERIOD", "Period"]
