"""Temporal analytics for effective-dated warehouse data and event logs, on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   reading the warehouse and log tables, and the writers that publish results;
* ``functions`` column expressions (portfolio codes, trailing windows, JSON repair, event times);
* ``operators`` reusable relational and temporal operators (point-in-time joins, previous values,
  version audits, type-2 dimension maintenance, leg pairing, key translation);
* ``plans``     the reports and jobs built from them, each a function of ``(spark, root)``;
* ``streaming`` the Structured Streaming forms of the event and run-log jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
