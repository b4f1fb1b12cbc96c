"""Incremental sales ingest on Structured Streaming.

New sales files are picked up as they land. Lines are deduplicated against
everything seen before by Spark's streaming ``dropDuplicates``, whose state
(the key columns of the lines kept so far) lives in the state store and is
checkpointed with the source offsets, so a restart resumes exactly where the
last committed batch ended. Each micro-batch is then typed with the batch
rules and added to the stored table ``transactions``, which other jobs read; a batch
that is replayed after a failure replaces its first attempt, so rows are neither
lost nor repeated.
For large state, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.functions import parse_decimal
from immolens.plans.transactions import (
    MONTHLY, SALE_COLUMNS, TRANSACTIONS_TABLE, sale_keys, stored_transactions, typed_sale_lines, with_sale_month,
)
from immolens.session import checkpoint_root, output_root
from immolens.sources.landing import SALES, landed_glob, landed_path
from immolens.sources.tables import publish_stream, write_stream_load

#: Ids are ``(batch << ID_BATCH_SHIFT) + row number within the batch``: room for
#: 2^28 batches of 2^35 lines.
ID_BATCH_SHIFT = 35
#: Layout version of the kept progress and state; a change of layout gets new folders.
STATE_VERSION = 3


def with_batch_ids(lines: DataFrame, batch_id: int) -> DataFrame:
    """Give each line of a micro-batch an id no other batch can produce.

    Partitions take turns in numbering their sorted lines, so a replayed batch gives
    every line the id that it had before.
    """
    partitions = lines.rdd.getNumPartitions()
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ids = F.lit(batch_id << ID_BATCH_SHIFT) + row * partitions + F.spark_partition_id()
    return lines.sortWithinPartitions(*SALE_COLUMNS).select(ids.alias("id"), *SALE_COLUMNS)


def ingest_sales_stream(spark: SparkSession, source: str, stream: str, checkpoint: str,
                        schema, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the incremental ingest from ``source`` (a folder or glob of Parquet
    sales files) into the stored table ``transactions``; returns the query.

    ``stream`` names the ingest: the table holds the lines of its batches, and takes
    the place of what another ingest has stored.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Lines that typing would drop don't enter the state.
    distinct_keys = sale_keys(reader.parquet(source)).where(
        F.col("date_mutation").isNotNull() & F.col("code_postal").isNotNull()
        & parse_decimal("valeur_fonciere", to="decimal(12,2)").isNotNull()).dropDuplicates()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = with_sale_month(with_batch_ids(typed_sale_lines(batch), batch_id))
        write_stream_load(lines, TRANSACTIONS_TABLE, stream, batch_id, MONTHLY)

    writer = (distinct_keys.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_transactions_incremental_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest the landed sales file(s) incrementally into the stored table ``transactions`` and return its lines.

    Progress and batches are kept per source, so running the job again picks up only
    files that landed since and leaves earlier rows untouched. If another ingest has
    replaced the table meanwhile, the stream's lines take its place again.
    """
    place = f"{output_root(spark)} {landing_dir.rstrip('/')}"
    stream = f"stream_v{STATE_VERSION}_" + hashlib.sha1(place.encode()).hexdigest()[:12]
    schema = spark.read.parquet(landed_path(landing_dir, SALES)).schema
    query = ingest_sales_stream(spark, landed_glob(landing_dir, SALES), stream,
                                os.path.join(checkpoint_root(spark), f"transactions_{stream}"), schema)
    query.awaitTermination()
    typed = typed_sale_lines(sale_keys(spark.createDataFrame([], schema)))
    publish_stream(with_sale_month(with_batch_ids(typed, 0)), TRANSACTIONS_TABLE, stream, MONTHLY)
    return stored_transactions(spark).drop(*MONTHLY)
