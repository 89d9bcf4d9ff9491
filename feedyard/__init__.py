"""feedyard: Spark jobs that land, clean and report on three social-post feeds.

The three feeds are posts (``pin``), where each post was made (``geo``) and the
user behind each post (``user``).  Records travel as JSON through topics and
streams; the jobs here read them with declared all-text schemas, clean them
into typed tables with built-in Spark expressions and answer the reporting
questions (category popularity, most-followed posters, sign-ups and median
follower counts) as distributed aggregations.

Sub-packages:

* ``functions``  column expressions (parsing, cleaning, JSON encoding)
* ``sources``    readers and writers for tables, topics, streams, CSV and JDBC
* ``operators``  DataFrame-to-DataFrame building blocks (cleaners, joins,
                 ranking, medians, merges, data-quality checks)
* ``plans``      the reports, the scheduled batch run, ingestion jobs and one
                 runnable job per query name
* ``streaming``  Structured Streaming jobs for the same cleaning and reports
"""

__version__ = "0.1.0"
