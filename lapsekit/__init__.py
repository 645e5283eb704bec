"""lapsekit: churn analytics for customer transaction panels on Apache Spark.

The library turns a feed of monthly customer transaction records into a
per-record churn feature table, trains and evaluates tree-ensemble churn
classifiers with MLlib, explains individual predictions in bulk, and keeps
all of that current from streaming or incremental deliveries.  Every job is
a DataFrame program: Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
