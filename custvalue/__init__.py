"""custvalue: customer-value analytics on Spark.

Turns raw order, web and email events into one row of attributes per customer,
prepares model features, trains and applies regression models on the cluster,
reports their accuracy and tracks run-over-run drift, all as DataFrame and MLlib
operations.
"""

__version__ = "0.1.0"
