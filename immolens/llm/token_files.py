"""Token ids in compact files that can be searched without being unpacked.

Each shard is a wavelet matrix: one plane of bits for each bit of an id, where
every plane is ordered by the bits above it. Ranks on the planes give the token
at a position, how often a token occurs, and where.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.tokens import tokenizer_json, word_tokenizer
from immolens.llm.words import list_column, slices
from immolens.session import checkpoint_root

_SHARD = ("part int, tokens_before long, doc_ids array<long>, lengths array<int>, n_tokens long, "
          "planes array<binary>")


class WaveletMatrix:
    """A sequence of ids as bit planes, the highest bit first."""

    def __init__(self, size: int, planes: list[bytes]):
        self.size = size
        self.planes = [np.frombuffer(p, "<u8") for p in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, bits = [], int(ids.max(initial=0)).bit_length()
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in range(bits - 1, -1, -1):
            ones = (ids >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little").tobytes()
            planes.append(packed + bytes(-len(packed) % 8))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(int(len(ids)), planes)

    def to_bytes(self) -> list[bytes]:
        return [p.tobytes() for p in self.planes]

    def _ones(self, level: int, upto: np.ndarray) -> np.ndarray:
        """Ones among the first ``upto`` bits of a plane."""
        if not hasattr(self, "_totals"):
            self._totals = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)])
                            for p in self.planes]
            self._padded = [np.append(p, np.uint64(0)) for p in self.planes]
        word, rest = upto >> 6, (upto & 63).astype(np.uint64)
        below = self._padded[level][word] & ((np.uint64(1) << rest) - np.uint64(1))
        return self._totals[level][word] + np.bitwise_count(below)

    def _zeros(self, level: int) -> int:
        return self.size - int(self._ones(level, np.array([self.size]))[0])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Ids at the given positions."""
        at, out = np.asarray(positions, np.int64), np.zeros(len(positions), np.uint32)
        for level in range(len(self.planes)):
            before = self._ones(level, at)
            one = self._ones(level, at + 1) > before
            out = out << np.uint32(1) | one
            at = np.where(one, self._zeros(level) + before, at - before)
        return out

    def _span(self, token: int, upto: int) -> tuple[int, int]:
        """Where the first ``upto`` places' occurrences of ``token`` end up below the last plane."""
        a, b = 0, upto
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._ones(level, np.array([a, b]))
            if token >> (len(self.planes) - 1 - level) & 1:
                a, b = (int(x) + self._zeros(level) for x in ones)
            else:
                a, b = a - int(ones[0]), b - int(ones[1])
        return a, b

    def count(self, token: int, upto: int | None = None) -> int:
        """How often ``token`` occurs among the first ``upto`` ids (all by default)."""
        a, b = self._span(token, self.size if upto is None else upto)
        return b - a

    def find(self, token: int) -> np.ndarray:
        """Positions of ``token``, ascending: select on each plane, from the last one up."""
        a, b = self._span(token, self.size)
        at = np.arange(a, b)
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            wanted = at - self._zeros(level) if one else at
            bits = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little")
            at = np.flatnonzero(bits == one)[wanted]
        return at

    def decode(self) -> np.ndarray:
        """All ids in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.size, kind)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane.view(np.uint8), count=self.size, bitorder="little").view(bool)
            zeros = self.size - int(np.count_nonzero(ones))
            above = np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | kind(1 << bit)
            out = above
        return out.astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids under ``path``, in ascending doc_id order.

    Each document ends with ``end_id``. A null text is an empty document, documents
    with a null id come first, and repeated rows are all written. The documents are
    range-partitioned, and each task cuts its range into shards of about 4 MB of text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = word_tokenizer(definition.value), 0
        for part in slices(batches):
            ids, lengths = encoder.encode(part["text"], end_id)
            yield pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([before]),
                list_column(part["doc_id"], [part.num_rows], pa.int64()),
                list_column(lengths, [part.num_rows], pa.int32()), pa.array([len(ids)]),
                pa.array([WaveletMatrix.build(ids).to_bytes()], pa.list_(pa.binary())),
            ], names=["part", "tokens_before", "doc_ids", "lengths", "n_tokens", "planes"])
            before += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _SHARD).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids (little-endian, 4 bytes each) from the files, with ``start``, the
    number of ids of all documents before it."""
    shards = spark.read.schema(_SHARD).parquet(path)
    ends = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toArrow()  # a row for each task that wrote
    starts = np.concatenate([[0], np.cumsum(ends["n"].to_numpy())])
    part_start = dict(zip(ends["part"].to_pylist(), starts.tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["planes"]).decode().astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                first = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(first + row["tokens_before"] + part_start[row["part"]]),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(first, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return shards.mapInArrow(decode, "doc_id long, start long, ids binary")


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids, read the files back, and return a digest of each document's ids."""
    path = f"{checkpoint_root(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
