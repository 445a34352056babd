"""wakeline: motorboat-racing analytics on Apache Spark.

Six-boat races produce cards, exhibitions, results, reports, payouts and a
high-volume stream of odds snapshots.  This package loads those feeds into
clean tables and answers analytical questions about them with Spark
DataFrames, Spark SQL and Structured Streaming.

Layout
------
sources     typed readers and partitioned writers for the raw feeds
functions   column expressions for the racing rules (placings, points,
            start timings, terms, grades, canonical names)
operators   reusable DataFrame operators (latest row per key, as-of lookup,
            competition ranking, gaps and islands, heavy hitters, PageRank,
            sequential rating rounds)
plans       the analytical jobs, one function per job taking
            ``(spark, data_root)`` and returning a DataFrame
streaming   Structured Streaming jobs over the odds and results feeds
"""

__all__ = ["session"]
