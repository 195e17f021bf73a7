"""Retail transaction ingestion, reports and models on Apache Spark.

Transactions are published from CSV exports to a topic and ingested into a store. Reports and models read the store;
live reports and scoring read the topic. Importing the package does not start a Spark session or run any jobs.
"""

from tillflow.sources.location import Location

__all__ = ["Location"]
