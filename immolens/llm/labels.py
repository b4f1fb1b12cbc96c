"""Labelled rows for training, and rows that are held out for measuring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is trained on, at most. It bounds the time and memory
#: of training, which happens in one place; scoring and corpus statistics cover every row.
TRAINING_ROWS = 12_000


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all documents whose labels training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """text and label (0 or 1) of at most ``limit`` documents that are not held out, chosen by a hash of the id."""
    chosen = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id")).limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
