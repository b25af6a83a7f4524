"""quarry: batch and streaming jobs over line-oriented landing data, written for Spark.

The library turns raw text lines (user lists, activity logs, name lists, free text
and task logs) into typed tables, joins them in several ways (shuffle, sort-merge,
broadcast and Bloom-filtered), sorts them (secondary and total order), samples them,
counts words, and reads and writes plain, compressed and Avro files.  Every operator
is a plain ``DataFrame -> DataFrame`` function, so Catalyst plans the whole job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
