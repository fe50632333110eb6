"""lakeshelf: batch lakehouse jobs for a retail-banking data platform, built on Spark.

The package reads delimited text, JSON, XML and Parquet; lands raw files in a bronze
layer; applies declarative data-quality rules to produce silver entities; scores credit
risk; joins a star schema into a wide table; and cuts gold reports. Table maintenance
(partition loads, drops, masked updates, deletes), streaming ingest, a pandas-on-Spark
bridge and k-means segmentation sit alongside.

Sub-packages:

- ``sources``: readers, writers and declared schemas.
- ``operators``: relational building blocks, quality rules, entity modelling, reports,
  table maintenance and clustering.
- ``functions``: column expressions and user-function adapters.
- ``plans``: end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming ingest jobs.
"""

__version__ = "0.1.0"
