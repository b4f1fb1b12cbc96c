"""Document collections: one JSON document per row (JSON Lines files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_documents(df: DataFrame, path: str) -> DataFrame:
    """Replace the collection at ``path`` with one document per row; return it read back."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def scan_documents(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Load a document collection with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)
