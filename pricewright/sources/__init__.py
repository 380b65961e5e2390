"""Readers and writers: Parquet tables, Avro, CSV, JDBC, catalog tables and the search index."""
