"""Engagement and churn analytics for a rewards app, built on PySpark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``sources`` contains readers and writers. ``plans`` and ``streaming`` compose them into jobs that
take a Spark session and a data directory. ``models`` trains on the output tables of those jobs.
"""

__version__ = "0.1.0"
