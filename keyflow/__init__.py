"""Replacement chain resolution, validated master data changes and access log analysis on Apache Spark.

``functions``  column expressions and the depot-SKU key layout
``sources``    table readers, result publishing, scratch storage and database access
``operators``  DataFrame transformations
``streaming``  Structured Streaming jobs built on the same operators
``plans``      built-in jobs that read named input tables; run them with ``python -m keyflow``
"""

__version__ = "0.1.0"
