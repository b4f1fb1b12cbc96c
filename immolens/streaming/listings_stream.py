"""Incremental listing extraction on Structured Streaming.

Pages are parsed as they land, and the parsed pages (cards and card counts,
far smaller than the HTML) are kept in a table with one folder per committed
micro-batch, replaced whole if the batch is replayed. Because a late page can
change its crawl's cards -- an empty page arriving late cuts the crawl
short -- each batch recomputes the cards of the crawls it touched, over all
their parsed pages, and rewrites the snapshots of the fetch dates those
crawls span. The snapshots therefore always equal what the batch job would
write over the pages seen so far, whatever the arrival order or restarts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.plans.pages import LISTING_SITE, cards_from_parsed, parsed_listing_pages
from immolens.session import checkpoint_root, export_path, table_path
from immolens.sources.delimited import csv_writer
from immolens.sources.landing import PAGES, landed_glob, landed_path

PARSED_SCHEMA = ("page_id bigint, crawl_id string, page_no int, fetched_at timestamp_ntz, "
                 "n_cards int, cards array<struct<card_no:int, price:string, area:string, "
                 "title:string, href:string, has_link:boolean>>, ingest_batch bigint, "
                 "run_date date")
INDEX_SCHEMA = "crawl_id string, run_date date, ingest_batch bigint"
BATCH_SCHEMA = PARSED_SCHEMA.replace("ingest_batch bigint, ", "")
BATCH_INDEX_SCHEMA = INDEX_SCHEMA.replace(", ingest_batch bigint", "")
#: Layout version of the kept progress and state; a change of layout gets new folders.
STATE_VERSION = 3
BATCH_COLUMN = "ingest_batch"


def read_parsed(spark: SparkSession, parsed_path: str, dates=None) -> DataFrame:
    """Parsed listing pages kept so far, optionally only those fetched on ``dates``
    (a partition filter: other dates' files are not opened)."""
    df = spark.read.schema(PARSED_SCHEMA).parquet(parsed_path)
    if dates is not None:
        df = df.where(F.col("run_date").isin(list(dates)))
    return df.drop(BATCH_COLUMN, "run_date")


def refresh_snapshots(spark: SparkSession, parsed_path: str, index_path: str,
                      touched: DataFrame, snapshot_path: str,
                      base_url: str = LISTING_SITE) -> None:
    """Rewrite the dated snapshots that the crawls in ``touched`` contribute to.

    The small crawl-to-dates index says which fetch dates the touched crawls
    span (``affected``) and which crawls appear on those dates; only the pages
    of those crawls are read back, from the date partitions they live in,
    since a crawl's first empty page decides which of its cards count.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(index_path).drop(BATCH_COLUMN).distinct()
    affected = [r.run_date for r in index.join(touched, on="crawl_id", how="left_semi")
                .select("run_date").distinct().collect()]
    if not affected:
        return
    crawls = index.where(F.col("run_date").isin(affected)).select("crawl_id").distinct()
    needed = [r.run_date for r in index.join(crawls, on="crawl_id", how="left_semi")
              .select("run_date").distinct().collect()]
    pages = read_parsed(spark, parsed_path, needed).join(crawls, on="crawl_id", how="left_semi")
    cards = cards_from_parsed(pages, base_url).where(F.col("run_date").isin(affected)).cache()
    try:
        present = {r.run_date for r in cards.select("run_date").distinct().collect()}
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            if present:
                by_date = cards.hint("rebalance", "run_date").sortWithinPartitions("run_date")
                (csv_writer(by_date, mode="overwrite")
                 .partitionBy("run_date").csv(snapshot_path))
            empty = cards.drop("run_date").limit(0)
            for day in affected:
                if day not in present:
                    # Every card of that day was withdrawn: its snapshot becomes empty.
                    csv_writer(empty, mode="overwrite").csv(
                        os.path.join(snapshot_path, f"run_date={day.isoformat()}"))
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    finally:
        cards.unpersist()


def extract_listings_stream(spark: SparkSession, source: str, parsed_path: str,
                            snapshot_path: str, checkpoint: str, schema,
                            max_files_per_trigger: int | None = None,
                            base_url: str = LISTING_SITE, available_now: bool = True):
    """Start the incremental extraction from ``source`` (folder or glob of page
    files); returns the streaming query. Parsed pages go to ``parsed_path``
    (by batch, then by fetch date) with a crawl-to-dates index beside it."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(source)
    index_path = parsed_path.rstrip("/") + "_crawl_dates"

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(parsed_path, f"{BATCH_COLUMN}={batch_id}")
        index_folder = os.path.join(index_path, f"{BATCH_COLUMN}={batch_id}")
        # Every later step opens these files, so each date gets few of them, not one from each task.
        (parsed_listing_pages(batch).withColumn("run_date", F.to_date("fetched_at"))
         .hint("rebalance", "run_date")
         .write.mode("overwrite").partitionBy("run_date").parquet(folder))
        written = spark.read.schema(BATCH_SCHEMA).parquet(folder)
        written.select("crawl_id", "run_date").distinct().write.mode("overwrite").parquet(index_folder)
        touched = spark.read.schema(BATCH_INDEX_SCHEMA).parquet(index_folder).select("crawl_id").distinct()
        refresh_snapshots(spark, parsed_path, index_path, touched, snapshot_path, base_url)

    writer = (pages.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_listing_snapshot_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Extract adverts from the landed pages incrementally; return the current
    cards, the rows of the dated snapshots."""
    tag = f"v{STATE_VERSION}_" + hashlib.sha1(landing_dir.rstrip("/").encode()).hexdigest()[:12]
    parsed_path = table_path(spark, f"listing_pages_stream_{tag}")
    snapshot_path = export_path(spark, f"listings_stream_{tag}")
    checkpoint = os.path.join(checkpoint_root(spark), f"listings_stream_{tag}")
    schema = spark.read.parquet(landed_path(landing_dir, PAGES)).schema
    query = extract_listings_stream(spark, landed_glob(landing_dir, PAGES), parsed_path,
                                    snapshot_path, checkpoint, schema)
    query.awaitTermination()
    return cards_from_parsed(read_parsed(spark, parsed_path))
