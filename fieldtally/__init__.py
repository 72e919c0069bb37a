"""Field-sales analytics on Spark.

Reports, batch exports and streaming jobs over the entries that sales
representatives record on customer visits.  Every report is a plain
``DataFrame -> DataFrame`` function, so it composes with any Spark source and
runs unchanged from a laptop session to a large cluster.
"""

__all__ = ["schema", "session"]
