"""dimhistory: dated version history (type-2 slowly changing dimensions) on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (tables, runs, CSV landing),
``operators`` (versioning, checks, change detection, upsert, reports, fact joins),
``plans`` (jobs over a folder of tables, the versioned history store) and ``streaming``
(Structured Streaming jobs).
"""

__version__ = "0.1.0"
