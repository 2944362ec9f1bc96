"""ticketlake: incremental batch analytics for customer-service complaint data on Spark.

Five source feeds (customer exports, agent roster sheets, call-centre logs, web-form
requests and social-media complaints) land in a Parquet lake. The library tracks which
lake files each raw table has loaded, appends new or changed files, publishes staging
views, rebuilds the customer and agent dimensions, merges the multi-channel complaint
fact table, and runs declarative data-quality rules over the result.

Every operator is a ``DataFrame -> DataFrame`` function that Spark plans and runs;
jobs that write (extracts, loads, snapshots) take their paths as arguments.
"""

__version__ = "0.1.0"
