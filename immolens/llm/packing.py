"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents and gaps are kept in order of size. In each round the longest documents
that are left go to the smallest gaps that hold them, as many into each as fit; where
more documents than gaps meet, their rank decides, and the rest goes on to the next
larger gap or opens new sequences. Then the gaps shrink, and the next round begins.
The result has as many sequences as placing the documents one by one. Documents of one
length are interchangeable, so rounds need only the number of documents of each
length: at most as many figures as a sequence has tokens, whatever the corpus.
The documents themselves are ranked and placed where they are.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.llm.tokens import tokenizer_json, word_tokenizer
from immolens.llm.words import SMALL_SLICE_BYTES, ranges, slices
from immolens.session import materialize


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` items of each length.

    Each row (length, first rank, first sequence, offset) says that items of the
    length from that rank on, up to the next row's, go to consecutive sequences from
    the first one on, all at the offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by size: first sequence, how many
    sizes: list[int] = []
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect.bisect_left(sizes, length)
            gap = sizes[k] if k < len(sizes) else capacity
            # What an item leaves of the smallest gap is smaller still, so the next one goes there too while it fits.
            each = min(gap // length, left)
            n = left // each
            if k < len(sizes):
                first, there = gaps[gap].pop()
                n = min(n, there)
                if there > n:
                    gaps[gap].append((first + n, there - n))
                if not gaps[gap]:
                    del gaps[gap], sizes[k]
            else:
                first, opened = opened, opened + n
            rows += [(length, rank + n * turn, first, capacity - gap + length * turn) for turn in range(each)]
            rest = gap - each * length
            if rest:
                if rest not in gaps:
                    bisect.insort(sizes, rest)
                gaps[rest].append((first, n))
            rank, left = rank + n * each, left - n * each
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Sequence and offset for every item (item_id, length), with lengths from 1 to ``capacity``.

    Items are range-sorted by length, so a length that a third of them share is
    spread over many tasks. Ties go by item_id, which has to be unique.
    """
    spark = items.sparkSession
    ranged = materialize(items.select("item_id", F.col("length").cast("long")).repartitionByRange("length", "item_id")
                         .withColumn("part", F.spark_partition_id()))
    totals = ranged.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = totals.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    local = F.row_number().over(Window.partitionBy("length", "part").orderBy("item_id")) - 1
    ranked = ranged.withColumn("rank", local).join(before, ["length", "part"])
    by_length = {r.length: r.n for r in totals.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator()}
    places = spark.sparkContext.broadcast(plan_sequences(by_length, capacity))  # its size depends on capacity alone

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, sequence, offset = places.value.T
        keys = length << 45 | first_rank
        for batch in batches:
            rank = batch["rank"].to_numpy()
            row = np.searchsorted(keys, batch["length"].to_numpy() << 45 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], pa.array(sequence[row] + rank - first_rank[row]), pa.array(offset[row])],
                names=["item_id", "sequence_id", "offset"])

    return ranked.select("item_id", "length", (F.col("before") + F.col("rank")).alias("rank")).mapInArrow(
        place, "item_id long, sequence_id long, offset long")


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text), each document followed by ``end_id`` and cut into
    pieces of at most ``capacity`` ids: item_id, doc_id, piece, start, length, ids.

    A null text is an empty document; null and repeated ids are kept row by row.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, item = word_tokenizer(definition.value), TaskContext.get().partitionId() << 40
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            ids, lengths = encoder.encode(part["text"], end_id)
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            number = ranges(np.zeros(len(lengths), np.int64), pieces)
            size = np.minimum(lengths[doc] - number * capacity, capacity)
            ends = np.cumsum(size)
            data = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(item + np.arange(len(doc))), part["doc_id"].take(pa.array(doc)), pa.array(number, pa.int32()),
                pa.array(number * capacity), pa.array(size),
                pa.array([data[4 * a:4 * b] for a, b in zip(ends - size, ends)], pa.binary()),
            ], names=["item_id", "doc_id", "piece", "start", "length", "ids"])
            item += len(doc)

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "item_id long, doc_id long, piece int, start long, length long, ids binary"), compression="zstd")


def packed_digest(docs: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pack ``docs`` and return every piece's place and the checksum of its ids."""
    pieces = token_pieces(docs, capacity)
    places = pack(pieces, capacity)
    return pieces.select("item_id", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).join(
        places, "item_id").drop("item_id")


def run_packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 4096 tokens."""
    return packed_digest(spark.read.parquet(f"{sf_dir}/documents.parquet"))
