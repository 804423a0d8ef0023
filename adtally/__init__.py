"""adtally: multi-tenant search and social advertising analytics on Spark.

Every job is a lazy ``DataFrame -> DataFrame`` transformation built from Spark's
own expressions, so Catalyst can push filters into the Parquet scans, prune
columns and pick join strategies, and every client and month is processed in
one plan.
"""

__version__ = "0.1.0"
