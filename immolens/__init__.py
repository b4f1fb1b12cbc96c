"""immolens: housing-market and socio-economic analytics on Spark.

The library cleans property-sale lines and official statistics, computes price
per square metre by department and region, relates prices to income,
unemployment, poverty and population, and produces the tables behind
distributions, correlations, regressions, maps, review-text scores, records
extracted from stored web pages and data-quality reports.

Layout:

* ``functions`` -- column expressions (number and date parsing, area codes).
* ``sources``   -- readers and writers at the edges (delimited text, Parquet,
  JSON documents, GeoJSON, HTML pages, JDBC).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (filters, joins,
  aggregates, statistics, text scoring, geometry).
* ``plans``     -- end-to-end jobs; each ``run_*`` function takes
  ``(spark, landing_dir)`` and returns the job's result.
* ``streaming`` -- incremental versions of the sales ingest and the listing
  extraction on Structured Streaming.
* ``schemas``   -- the column names and types of the stored tables.

``python -m immolens <job> <landing_dir>`` runs any job from the command line.
"""

__version__ = "0.1.0"
