"""Readers and writers at the edges of the jobs: landed raw tables, delimited
text, Parquet tables, JSON documents, GeoJSON, HTML pages and JDBC."""
