"""tallystream: video-visit analytics on Apache Spark.

Raw visit records arrive on a topic as JSON. The library decodes them into
typed visits, gives each visit a composite id, keeps all-time view counts per
video, enriches the counts with the video catalogue, and maintains a visit fact
log and a serving table (one row per video with its title and count). Every
transformation is a plain ``DataFrame -> DataFrame`` function so that batch
jobs, backfills and Structured Streaming pipelines share the same logic.

Package layout:

* ``functions``  column expressions (payload decoding, text rules, hashing)
* ``sources``    readers and writers: topic records, tables, SQL stores
* ``operators``  DataFrame transformations grouped by subject
* ``streaming``  the two long-running jobs and other streaming queries
* ``plans``      ready-to-run jobs that take ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
