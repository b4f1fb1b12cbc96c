"""Raw inputs as they land: one Parquet table per raw file, every text column a string."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Names of the landed raw tables.
SALES = "mutation_lines"
COMMUNES = "communes_ref"
REGIONS = "regions_ref"
DEPT_REGION_MAP = "dept_region_map"
INCOME = "income_obs"
COMMUNE_COMPARE = "commune_compare"
POPULATION = "dept_population"
JOBLESS_SHEET = "jobless_sheet"
CATALOG = "stat_datasets"
PAGES = "fetched_pages"
REVIEWS = "hotel_reviews"
OUTLINES = "area_outlines"


def landed_path(landing_dir: str, name: str) -> str:
    return os.path.join(landing_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one landed raw table from ``landing_dir``."""
    return spark.read.parquet(landed_path(landing_dir, name))


def landed_glob(landing_dir: str, name: str) -> str:
    """A file-stream source path matching the landed table ``name``.

    Streaming file sources watch a folder or a glob; a glob that matches the
    landed file (and files landing next to it under the same name) lets the
    incremental jobs start from the same inputs as the batch jobs.
    """
    path = landed_path(landing_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
