"""telemetra: a PySpark analytics lake for software-delivery telemetry.

Raw feeds (webhook deliveries, audit-log objects, billing and usage report
archives, licence roster pages) are refined into typed, validated and
deduplicated tables, and analytical queries and dashboard series are
declared over them with the DataFrame API so that Catalyst plans them.

Layout:

* ``sources``    readers with declared schemas, writers for bronze and silver
* ``functions``  column-expression helpers (JSON paths, lenient casts, clocks, keys)
* ``operators``  DataFrame -> DataFrame refinement steps per feed
* ``plans``      analytical queries and dashboard series over refined frames
* ``jobs``       batch jobs that refine and upsert into stored tables
* ``streaming``  incremental file-stream versions of the jobs
* ``queries``    ready-made ``(spark, root)`` entry points over a lake folder
"""

__version__ = "0.1.0"
