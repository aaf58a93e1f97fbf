"""hemoflow: blood-test analytics on Apache Spark.

The package turns five relational tables of lab data (accounts, uploaded lab
reports, one row per result, a catalog of standard test types and learned
name mappings), plus three raw feeds (lines extracted from report text, a
report change feed and erasure requests), into per-user trends, population
statistics, data-quality reports and consistent bulk changes.  Everything is
expressed with DataFrame operations so Catalyst plans it and the work scales
out with the cluster.
"""

__version__ = "0.1.0"
