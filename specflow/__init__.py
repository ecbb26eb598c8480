"""specflow: config-driven CRM table ingestion and analytics on Spark.

A table spec (a small JSON document) names a source object, its columns, a
predicate, a row cap and a rename map.  specflow turns each spec into a Spark
plan: read the object, filter, cap, project, convert values, add a surrogate
key, rename, and publish the result as a session view, a managed table, JSON
or CSV files, or a JDBC table.  Around that ingestion core it offers the
analyses a CRM data team runs over the ingested objects: current-state views
of versioned records, account hierarchies, duplicate detection, change
capture, delivery monitoring and streaming upserts.

All row-level work runs on Spark executors through the DataFrame API.
"""

__version__ = "0.1.0"
