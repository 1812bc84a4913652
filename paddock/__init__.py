"""paddock: incremental racing-results lakehouse jobs on Apache Spark.

Dated deliveries of eight racing feeds are loaded into typed Parquet tables
(full refresh for dimensions, keyed upserts for facts), presentation tables are
maintained incrementally (race results, standings, scored finishes), and
analyses rank drivers and teams across eras.  Row-level changes and table
history are plain DataFrame operators over Parquet.
"""

__all__ = ["config", "feeds"]
