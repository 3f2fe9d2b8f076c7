"""velocore: bike-share trip analytics on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function (``velocore.plans``),
built from a few reusable operators (``velocore.operators``) and column
expressions (``velocore.functions``).  Sources and sinks live in
``velocore.sources``; Structured Streaming jobs over the hourly trip feed live
in ``velocore.streaming``.  ``velocore.jobs`` wires each job to a folder of
Parquet tables, and ``python -m velocore`` runs any of them from the command
line.
"""

__version__ = "0.1.0"
