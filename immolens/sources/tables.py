"""Stored tables: Parquet datasets under the shared output folder.

A table is a folder of loads, one for each write, and a list of versions. A version
names the loads, or single partitions of them, that make up the table. Writing adds a
load beside the others and then a version, so a job that reads the table meanwhile
keeps the files it began with, and a failed write changes nothing. Two jobs that write
at once both succeed, one after the other. Writers return the table read back, which
cuts the lineage: later steps read files instead of recomputing the plan.

Loads that no version needs any more are left in place: :func:`unused_loads` lists them
for whoever keeps the storage tidy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from immolens.session import hadoop_path, materialize, table_path

_VERSIONS = "_versions"
#: Row groups that a partition of a clustered table has, about, and the bytes that a row is taken to have in them.
GROUPS_PER_PARTITION, ROW_BYTES = 64, 50


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset; a missing path is an error, not an empty table."""
    return spark.read.parquet(path)


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if it doesn't exist."""
    folder, files = hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def _newest(spark: SparkSession, name: str) -> tuple[int, dict | None]:
    """Number and content of a table's newest version; 0 and None for a table that was never written."""
    versions = [v for v in _names(spark, f"{table_path(spark, name)}/{_VERSIONS}") if v.isdigit()]
    if not versions:
        return 0, None
    path, files = hadoop_path(spark, f"{table_path(spark, name)}/{_VERSIONS}/{versions[-1]}")
    stream = files.open(path)
    try:
        return int(versions[-1]), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _publish(spark: SparkSession, name: str, df: DataFrame, partition_by: Sequence[str],
             parts_from: Callable[[list[str]], list[str]]) -> None:
    """Add a version whose parts follow from those of the newest one; starts over if another job was faster."""
    folder = f"{table_path(spark, name)}/{_VERSIONS}"
    while True:
        number, newest = _newest(spark, name)
        content = {"schema": df.schema.json(), "partition_by": list(partition_by), "parts": parts_from(newest["parts"] if newest else [])}
        draft, files = hadoop_path(spark, f"{folder}/.{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(json.dumps(content).encode())
        stream.close()
        target, _ = hadoop_path(spark, f"{folder}/{number + 1:020d}")
        if not files.exists(target) and files.rename(draft, target):
            return
        files.delete(draft, False)


def _write_load(df: DataFrame, name: str, partition_by: Sequence[str], load: str,
                options: Mapping[str, object] | None = None) -> list[str]:
    """Write a load and return its parts: the load itself, or one part for each partition."""
    writer = df.write.mode("overwrite").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_path(df.sparkSession, name)}/load={load}")
    return _parts(df.sparkSession, name, partition_by, load)


def _parts(spark: SparkSession, name: str, partition_by: Sequence[str], load: str) -> list[str]:
    folder = f"load={load}"
    if not partition_by:
        return [folder]
    return [f"{folder}/{n}" for n in _names(spark, f"{table_path(spark, name)}/{folder}") if n.startswith(f"{partition_by[0]}=")]


def write_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
                options: Mapping[str, object] | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` and return the table read back.

    ``mode`` is ``overwrite`` (replace the table), ``append``, or ``replace_partitions``:
    values of the first column of ``partition_by`` that occur in ``df`` are replaced, and the
    others keep their files. A table keeps its columns and partitioning when it is added to.
    ``options`` go to Spark's Parquet writer.
    """
    def parts_from(old: list[str]) -> list[str]:
        if mode == "overwrite":
            return new
        covered = {part.split("/")[1] for part in new} if mode == "replace_partitions" else set()
        return [part for part in old if part.split("/")[-1] not in covered] + new

    if mode not in ("overwrite", "append", "replace_partitions") or (mode == "replace_partitions" and not partition_by):
        raise ValueError(f"can't write a table with mode {mode!r} and partition_by {partition_by!r}")
    new = _write_load(df, name, partition_by, uuid.uuid4().hex, options)
    _publish(df.sparkSession, name, df, partition_by, parts_from)
    return read_table(df.sparkSession, name)


def write_stream_load(df: DataFrame, name: str, stream: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Add a stream's micro-batch to table ``name``.

    The table then holds all batches of that stream and nothing else. A batch that is
    replayed after a failure takes the place of its first attempt.
    """
    _write_load(df, name, partition_by, f"{stream}-{batch_id}")
    publish_stream(df, name, stream, partition_by)


def publish_stream(like: DataFrame, name: str, stream: str, partition_by: Sequence[str] = ()) -> None:
    """Make table ``name`` the finished batches of a stream, whose columns are those of ``like``."""
    spark = like.sparkSession
    root = table_path(spark, name)
    loads = [n.removeprefix("load=") for n in _names(spark, root) if n.startswith(f"load={stream}-")]
    parts = [part for load in loads if "_SUCCESS" in _names(spark, f"{root}/load={load}") for part in _parts(spark, name, partition_by, load)]
    if (_newest(spark, name)[1] or {}).get("parts") != parts:
        _publish(spark, name, like, partition_by, lambda old: parts)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest version of stored table ``name``; an absent table is an error that names it."""
    _, version = _newest(spark, name)
    if version is None:
        raise LookupError(f"there is no stored table {name!r} in {table_path(spark, name)}")
    schema, root = StructType.fromJson(json.loads(version["schema"])), table_path(spark, name)
    if not version["parts"]:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if version["partition_by"]:
        reader = reader.option("basePath", root)
    return reader.parquet(*(f"{root}/{part}" for part in version["parts"])).select(*(f"`{c}`" for c in schema.names))


def unused_loads(spark: SparkSession, name: str) -> list[str]:
    """Folders of table ``name`` that its newest version doesn't read. They can be deleted once no
    running job reads an older version; a stream's loads are needed as long as it goes on."""
    _, version = _newest(spark, name)
    used = {part.split("/")[0] for part in (version or {"parts": []})["parts"]}
    return [f"{table_path(spark, name)}/{n}" for n in _names(spark, table_path(spark, name)) if n.startswith("load=") and n not in used]


def query_table(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
                args: Mapping[str, object] | None = None) -> DataFrame:
    """Run parameterised SQL over named frames.

    ``tables`` are referenced in the SQL as ``{name}`` and ``args`` as named
    markers (``:start``), so values are never pasted into the SQL text. A list of
    values is bound as one array: ``array_contains(:depts, dept)``.
    """
    bound = {k: F.array(*map(F.lit, v)) if isinstance(v, (list, tuple)) else v for k, v in (args or {}).items()}
    return spark.sql(sql, args=bound, **dict(tables))


def query_stored(spark: SparkSession, sql: str, names: Sequence[str], args: Mapping[str, object] | None = None) -> DataFrame:
    """Run an analyst's SQL over the stored tables ``names``, written as ``{name}`` in the SQL, with bound values
    (see :func:`query_table`). A table that isn't stored is an error that names it."""
    return query_table(spark, sql, {name: read_table(spark, name) for name in names}, args)


def _order_number(df: DataFrame, column: str) -> Column:
    """A number that grows with the column: of dates the day of the month, of text the first five bytes."""
    kind = df.schema[column].dataType.typeName()
    if kind == "date":
        return F.dayofmonth(column).cast("double")
    if kind == "string":
        return F.conv(F.substring(F.hex(F.rpad(column, 5, " ")), 1, 10), 16, 10).cast("double")
    return F.col(column).cast("double")


def curve_position(df: DataFrame, columns: Sequence[str], bits: int = 4) -> Column:
    """Place of each row of ``df`` on a Z-order curve through ``columns``: rows that are close on it are close in all columns.

    Each column is cut at quantiles into ``2 ** bits`` cells of about equal size, so a value that
    many rows share doesn't empty the other cells. NULLs lie before all values.
    """
    shares = [k / 2 ** bits for k in range(1, 2 ** bits)]
    cuts = df.agg(*(F.percentile_approx(_order_number(df, c), shares, 10_000).alias(f"c{k}") for k, c in enumerate(columns))).first()
    position = F.lit(0)
    for k, column in enumerate(columns):
        number = _order_number(df, column)
        cell = sum((F.coalesce(number > cut, F.lit(False)).cast("int") for cut in sorted(set(cuts[k] or []))), F.lit(0))
        for bit in range(bits):
            position += F.shiftleft(F.shiftright(cell, bit).bitwiseAND(1), bit * len(columns) + k)
    return position


def write_clustered(df: DataFrame, name: str, partition_by: Sequence[str], near_by: Sequence[str],
                    sort_by: Sequence[str]) -> DataFrame:
    """Store ``df`` as table ``name``, laid out for lookups by any one of several columns.

    Partitions by the first columns; within them, rows that are close in all of
    ``near_by`` lie together (see :func:`curve_position`) and are sorted by ``sort_by``. Row
    groups are small next to a partition, so a lookup by one of these columns skips most of
    them by their statistics and dictionaries. Columns that ``df`` lacks are skipped.
    """
    partition_by, near_by, sort_by = ([c for c in names if c in df.columns] for names in (partition_by, near_by, sort_by))
    rows = materialize(df)  # read for the quantiles, the range bounds and the rows
    partitions = rows.select(*partition_by).distinct().count() if partition_by else 1
    size = rows.count() * ROW_BYTES // (partitions * GROUPS_PER_PARTITION)
    keys = [*partition_by, *(["__curve"] if near_by else []), *sort_by]
    laid = rows.withColumn("__curve", curve_position(rows, near_by)) if near_by else rows
    if keys:
        laid = laid.repartitionByRange(*keys[:-len(sort_by) or None]).sortWithinPartitions(*keys)
    return write_table(laid.drop("__curve"), name, partition_by=partition_by, options={
        "parquet.block.size": min(max(size, 32 << 10), 64 << 20)})


def write_snapshot(df: DataFrame, path: str, date_column: str = "run_date") -> bool:
    """Write one headed CSV snapshot per ``date_column`` value under ``path``.

    Only the dates present in ``df`` are replaced (dynamic partition
    overwrite), so a rerun for a day replaces that day and leaves others
    alone. Empty input writes nothing. Returns whether anything was written.
    """
    from immolens.sources.delimited import csv_writer

    if df.isEmpty():
        return False
    # Each task writes its own rows of every date it holds: a busy date is
    # written by many tasks instead of being gathered into one.
    csv_writer(df.sortWithinPartitions(date_column), mode="overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(date_column).csv(path)
    return True


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files of a written dataset (hidden and marker files excluded)."""
    return sorted(spark.read.text(path).inputFiles())
