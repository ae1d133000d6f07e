"""shoplake: web-shop and clickstream analytics on Spark.

The package turns raw shop data (landed JSON documents, relational snapshots
and broker topics) into bronze, silver and gold tables, computes per-user
engagement, runs clickstream alerts, correlations and windowed counts, and
builds the feature tables, models and scores of the order-value model.

Layout:

* ``sources``   -- readers for the raw inputs (tables, topics, files, JDBC).
* ``functions`` -- column expressions (birth numbers, regions, time flags...).
* ``operators`` -- DataFrame -> DataFrame transformations, batch and stream.
* ``streaming`` -- helpers that run a transformation as a checkpointed stream.
* ``plans``     -- jobs of the form ``job(spark, tables_dir, ...)`` that read
  the raw tables, run the operators and write their outputs.
"""

__version__ = "0.1.0"
