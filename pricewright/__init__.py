"""pricewright: product pricing analytics on Apache Spark.

The package validates a landed product catalogue, computes gross list prices,
publishes catalogue and price documents, keeps the catalogue current from a
change feed, analyses the price history, generates seed catalogues from word
lists and fits a Lasso house-price model. Every operator takes and returns
Spark DataFrames; reading and writing stay at the edges (``sources``) and the
caller owns the ``SparkSession``.

Layout:

* ``functions``  column expressions (measure parsing, rules, gross price, draws)
* ``sources``    readers and writers (Parquet, Avro, CSV, JDBC, tables, search index)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      end-to-end jobs and named queries over a folder of tables
* ``streaming``  Structured Streaming versions of the catalogue and price jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
