"""Delimited text in and out.

Raw files are read with every column as a string (types are never inferred:
inference turns ``01000`` into 1000) and cast once, by the jobs, with the
parsers of :mod:`immolens.functions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from immolens.session import materialize, release

ENCODINGS = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "utf-8-sig": "UTF-8", "utf8": "UTF-8"}


def scan_delimited(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
                   columns: Sequence[str] | None = None, multiline: bool = False) -> DataFrame:
    """Headed delimited text as all-string columns.

    Doubled quotes inside quoted fields are read as one quote. ``multiline``
    allows line breaks inside quoted fields; it stops Spark from splitting a
    file between tasks, so turn it on only for free text such as reviews.
    A UTF-8 byte-order mark on the first header is dropped.
    """
    enc = ENCODINGS.get(encoding.lower(), encoding)
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", enc)
          .option("escape", '"').option("multiLine", multiline)
          .option("inferSchema", False).csv(path))
    if df.columns and df.columns[0].startswith("﻿"):
        df = df.withColumnRenamed(df.columns[0], df.columns[0].lstrip("﻿"))
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df


def sniff_separator(spark: SparkSession, path: str, candidates: Sequence[str] = (";", ",")) -> str:
    """Pick the separator from the header line: the candidate that splits it into
    the most fields (a semicolon file with commas in names still wins). What stands in quotes doesn't count."""
    header = spark.read.text(path).limit(1).select(F.regexp_replace("value", '"[^"]*"', "")).collect()
    if not header:
        return candidates[0]
    line = header[0][0]
    return max(candidates, key=lambda s: (line.count(s), -candidates.index(s)))


def scan_any_delimiter(spark: SparkSession, path: str, candidates: Sequence[str] = (";", ","),
                       encoding: str = "UTF-8", multiline: bool = False) -> DataFrame:
    """Read a delimited file whose separator may be any of ``candidates``; see :func:`scan_delimited`."""
    return scan_delimited(spark, path, sep=sniff_separator(spark, path, candidates),
                          encoding=encoding, multiline=multiline)


def scan_sheet_export(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A spreadsheet exported as delimited text, as ``(row_no, cells)`` rows.

    Sheets carry title lines above their header, so rows are kept by position:
    ``row_no`` is the 1-based number of the record and ``cells`` its fields, empty
    ones NULL. Quoted cells may hold separators, line breaks and doubled quotes; blank lines
    are records too. Each exported sheet is one small file, read whole.
    """
    quoted, plain = r'"[^"]*+(?:""[^"]*+)*+"', rf'(?:(?!\Q{sep}\E)[^"\r\n])*+'
    field = rf"({quoted}|{plain})(\Q{sep}\E|\r?\n|\z)"
    text = F.regexp_replace("value", r"^\x{FEFF}|\r?\n\z", "")
    fields = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), F.posexplode(F.regexp_extract_all(text, F.lit(field), F.lit(0))).alias("pos", "field"))
    # The match at the end of the text that follows a field without a terminator is no field.
    before = F.lag("field").over(Window.partitionBy("file").orderBy("pos"))
    ends = lambda c: c.rlike(rf"(\Q{sep}\E|\n)\z")
    fields = fields.withColumn("real", before.isNull() | ends(before)).where("real")
    raw = F.regexp_extract("field", field, 1)
    cell = F.when(raw.startswith('"'), F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)
    breaks = F.regexp_extract("field", field, 2).endswith("\n").cast("int")
    rows = fields.withColumn("breaks", breaks).withColumn("row_no", (F.lit(1) + F.sum("breaks").over(
        Window.partitionBy("file").orderBy("pos")) - F.col("breaks")).cast("int"))
    cells = F.array_sort(F.collect_list(F.struct("pos", F.nullif(cell, F.lit("")).alias("cell"))))
    return rows.groupBy("file", "row_no").agg(cells.alias("cells")).select(
        "row_no", F.transform("cells", lambda c: c["cell"]).alias("cells"))


def csv_writer(df: DataFrame, mode: str = "overwrite") -> DataFrameWriter:
    """Headed UTF-8 CSV writer that keeps text exactly: no trimming, quotes doubled,
    NULL as an empty field, ISO dates."""
    return (df.write.mode(mode).option("header", True).option("encoding", "UTF-8")
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed UTF-8 CSV files, one per partition, in parallel."""
    csv_writer(df, mode).csv(path)


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as exactly one headed CSV file (a download), replacing an earlier one.

    The rows are computed in parallel and stored by column, well compressed, so that
    the one task that writes the file has little to read. Returns the path of the written file.
    """
    from immolens.sources.tables import list_files

    rows = materialize(df, compression="zstd")
    csv_writer(rows.coalesce(1)).csv(path)
    release(rows)
    files = [f for f in list_files(df.sparkSession, path) if f.endswith(".csv")]
    return files[0] if files else path


def read_csv_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`csv_writer` back with its schema.

    Several tasks share a large file, unless a text in it holds a line break: such a file can't be split.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    # A line that ends inside a quoted field has an odd number of quotes.
    broken = lines.where(F.col("value").contains("\r") | (F.regexp_count("value", F.lit('"')) % 2 == 1))
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("escape", '"').option("multiLine", not broken.isEmpty())
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").csv(path))


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str,
                   sep: str = ",") -> DataFrame:
    """Convert a headed CSV dataset to Snappy Parquet with every column kept as text."""
    df = scan_delimited(spark, csv_path, sep=sep)
    df.write.mode("overwrite").option("compression", "snappy").parquet(parquet_path)
    return spark.read.parquet(parquet_path)
