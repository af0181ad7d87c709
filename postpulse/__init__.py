"""postpulse: opinion measurement over large tables of short social posts, on Spark.

The package selects posts by keyword, place and day, deduplicates and cleans
them, assigns a topic, scores them with a pluggable sentiment scorer and
produces per-country daily results, time series and term counts.

Layout:

* ``functions`` -- Column -> Column building blocks (text cleaning, topics,
  lexicon scores, dates, landing-file paths).
* ``operators`` -- DataFrame -> DataFrame operators (filters, dedup,
  aggregates, search, feeds, sorting, scoring, validation).
* ``sources`` -- readers and writers at the edges (CSV landing files, the raw
  archive, result documents, SQL tables, the JSON response envelope).
* ``plans`` -- end-to-end jobs and the table-level entry points that take a
  SparkSession and a folder of input tables.
* ``streaming`` -- Structured Streaming forms of the daily job and of the
  newest-copy post table.
"""

__version__ = "0.1.0"
