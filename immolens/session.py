"""Session settings and the shared locations jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session option naming the shared folder where jobs store their tables and
#: exports. When unset, the session's warehouse folder is used.
OUTPUT_DIR_CONF = "immolens.output.dir"


def build_session(master: str | None = None, app_name: str = "immolens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution re-plans joins, splits skewed join partitions and
    coalesces small shuffle partitions at run time; the session clock is UTC
    so load stamps agree everywhere; streaming state (the keys of ingested
    sale lines) lives in RocksDB, off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Landed pages are large rows: small Arrow batches keep the Python side
        # of the HTML parsers within a steady memory budget.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    checkpoint = session.conf.get("spark.checkpoint.dir", None)
    if checkpoint and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoint)
    return session


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store tables, CSV exports and snapshots.

    Taken from the ``immolens.output.dir`` session option, else from
    ``spark.sql.warehouse.dir`` -- on a cluster both name shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming progress and lineage cuts.

    It is the folder the cluster names in ``spark.checkpoint.dir``, else the one in
    ``immolens.output.dir``. In local mode it falls back to ``checkpoints`` under
    :func:`output_root`; on a cluster that would be one machine's disk, so there
    a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        root = spark.conf.get(OUTPUT_DIR_CONF, None)
        if not root:
            raise ValueError("On a cluster, name a folder that all machines share in spark.checkpoint.dir "
                             f"or {OUTPUT_DIR_CONF}: intermediate tables are written there.")
    return (root or os.path.join(output_root(spark), "checkpoints")).rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of the stored table ``name``."""
    return os.path.join(output_root(spark), "tables", name)


def export_path(spark: SparkSession, name: str) -> str:
    """Location of the export ``name`` (CSV files, document collections)."""
    return os.path.join(output_root(spark), "exports", name)


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Compute ``df`` once and cut its lineage with a written table.

    Used where an operator reads the same input in several passes (bounds,
    then counts): the upstream plan runs once, its rows are written as
    Parquet under ``materialized/`` in the checkpoint folder (columnar and
    compressed, so later passes read only the columns they use), and a lost
    executor re-reads files instead of recomputing the plan. Each call writes
    a folder of its own. :func:`release_materialized` deletes the folders once
    their results have been used; otherwise they go when the session's JVM ends.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "materialized", uuid.uuid4().hex)
    folder, files = hadoop_path(spark, path)
    files.deleteOnExit(folder)
    _materialized.append(path)
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    written._materialized_path = path
    return written


#: Folders that this process wrote and has not deleted yet.
_materialized: list[str] = []


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and the file system that holds it, as Hadoop's objects."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(context._jsc.hadoopConfiguration())


def release(written: DataFrame) -> None:
    """Delete the folder behind a frame that :func:`materialize` returned, once nothing reads it any more."""
    path = written._materialized_path
    if path in _materialized:
        _materialized.remove(path)
        folder, files = hadoop_path(written.sparkSession, path)
        files.delete(folder, True)


def release_materialized(spark: SparkSession) -> int:
    """Delete what :func:`materialize` has written in this process, and return how many
    folders that were. Frames that still read them can't be used afterwards."""
    n = len(_materialized)
    while _materialized:
        folder, files = hadoop_path(spark, _materialized.pop())
        files.delete(folder, True)
    return n
