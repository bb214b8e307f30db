"""trackline: Spark jobs that turn rail punctuality exports, a station registry,
administrative references and daily weather into analysis-ready tables.

Layout:

- ``functions``: column expressions (name folding, code padding, number and date parsing).
- ``operators``: DataFrame-to-DataFrame building blocks (filters, joins, deduplication,
  rollups, quality checks, graph traversal).
- ``sources``: scans and sinks (CSV, landed Parquet, JDBC, REST, the weather lookup).
- ``plans``: the jobs composed from them, one function per job taking
  ``(spark, source_dir)``.
- ``streaming``: the incremental versions of those jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
