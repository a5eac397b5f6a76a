"""Predefined queries over a folder containing the standard tables.

Every query is a function of ``(spark, data_dir)``. Queries that write output use a new folder under
``spark.checkpoint.dir``. Where a query can be expressed in SQL, it is paired with a DuckDB reference
statement written independently of the Spark plan; the tests compare the two.
"""
