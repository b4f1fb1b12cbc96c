"""Documents drawn so that their words come to resemble those of a target collection.

Runs of one to three words are counted in hashed buckets, over the whole corpus and
over the target. A bucket's gain is how much more common it is in the target (the
logarithm of the ratio, in thousandths), and a document's weight the sum of the gains
of all its runs. Noise added to the weights turns the highest scores into a random
draw in which better matching documents are likelier.

Weights are computed on bits. The counts of a document's buckets become planes, one for
each binary digit, with a bit for each bucket; so do the gains, whose sign is the top
plane of two's complement. The ones that a plane of counts shares with a plane of gains
are worth a power of two each, and the sum over all pairs of planes is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.words import ALNUM, SMALL_SLICE_BYTES, Words, slices, split_words
from immolens.session import materialize

BUCKETS = 10_000
#: Documents whose counts are turned into planes at once.
_BLOCK = 64


def _past(table: np.ndarray, register: np.ndarray) -> np.ndarray:
    """Registers moved on by a table with a row for each byte of the register."""
    return (table[0][register & 255] ^ table[1][register >> 8 & 255]
            ^ table[2][register >> 16 & 255] ^ table[3][register >> 24])


def _crc_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables that move a CRC-32 register past 0 to 31 zero bytes, and past 32, 64, 128 ... of them."""
    byte = np.arange(256, dtype=np.uint32)
    still = np.stack([byte << np.uint32(8 * k) for k in range(4)])
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(0xEDB88320), byte >> 1)
    one = np.stack([byte, *(still[1:] >> np.uint32(8))])
    short = [still]
    for _ in range(32):
        short.append(_past(one, short[-1]))
    doubled = [short.pop()]
    for _ in range(26):
        doubled.append(_past(doubled[-1], doubled[-1]))
    return np.stack(short), doubled


_SHORT, _DOUBLED = _crc_tables()
_SHORT_FLAT = _SHORT.ravel()


def crc_past_zeros(register: np.ndarray, n: np.ndarray) -> np.ndarray:
    """CRC-32 registers after ``n`` more zero bytes each."""
    at = (n & 31) << 10
    moved = _SHORT_FLAT[at + (register & 255)]
    for k in (1, 2, 3):
        moved ^= _SHORT_FLAT[at + (register >> 8 * k & 255) + 256 * k]
    for k in range(int(n.max(initial=0) >> 5).bit_length()):
        some = np.flatnonzero(n >> 5 + k & 1)
        moved[some] = _past(_DOUBLED[k], moved[some])
    return moved


def _crc_of_words(words: Words) -> np.ndarray:
    """Registers after the bytes of each word, from zero."""
    register = np.zeros(len(words.starts), np.uint32)
    todo, state, at, left = np.arange(len(register)), register, words.starts, words.ends - words.starts
    while len(todo):
        state = state >> 8 ^ _SHORT[1][0][(state ^ words.data[at]) & 255]
        register[todo] = state
        more = np.flatnonzero(left > 1)
        todo, state, at, left = todo[more], state[more], at[more] + 1, left[more] - 1
    return register


def run_buckets(words: Words, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every run of 1 to ``longest`` words of one text: the CRC-32 of the
    words joined by spaces, modulo ``BUCKETS``."""
    text, sizes, own = words.text_of_word(), words.ends - words.starts, _crc_of_words(words)
    # What a word adds to a register that has come past a space and its own length.
    lengths = np.arange(sizes.max(initial=0) + 1)
    after_space, run = (own ^ crc_past_zeros(np.full(len(lengths), start, np.uint32), lengths)[sizes]
                        for start in (_SHORT[1][0][32], 0xFFFFFFFF))
    texts, buckets = [], []
    for length in range(longest):
        if length:
            run = crc_past_zeros(run[:-1], sizes[length:] + 1) ^ after_space[length:]
        inside = text[length:] == text[:len(text) - length]
        texts.append(text[length:][inside])
        buckets.append((~run[inside] % np.uint32(BUCKETS)).astype(np.int64))
        if len(run) < 2:
            break
    return np.concatenate(texts), np.concatenate(buckets)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``. Every task adds up its own part first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            total += np.bincount(run_buckets(split_words(part["text"], ALNUM, lower=True))[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)  # one figure for each bucket, whatever the corpus
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` binary digits of the last axis: an axis of planes, each packed into 64-bit words."""
    padded = np.zeros((*values.shape[:-1], -(-values.shape[-1] // 64) * 64), values.dtype)
    padded[..., :values.shape[-1]] = values
    return np.stack([np.packbits((padded >> k & 1).astype(bool), axis=-1).view(np.uint64) for k in range(bits)], axis=-2)


def plane_product(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Sum of counts times gains for each row of planes of ``counts``; the last plane of ``gains`` is its sign."""
    worth = 1 << np.arange(len(gains), dtype=np.int64)
    worth[-1] *= -1
    total = np.zeros(len(counts), np.int64)
    for k in range(counts.shape[1]):
        shared = np.bitwise_count(counts[:, k, None] & gains).sum(axis=-1, dtype=np.int64)
        total += (shared @ worth) << k
    return total


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the gains of all its runs of words) for each row of ``docs``."""
    digits = int(np.abs(gains).max(initial=0)).bit_length() + 1
    planes = docs.sparkSession.sparkContext.broadcast(bit_planes(gains, digits))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SMALL_SLICE_BYTES):
            words = split_words(part["text"], ALNUM, lower=True)
            text, bucket = run_buckets(words)
            order = np.argsort(text, kind="stable")
            text, bucket = text[order], bucket[order]
            weight = np.zeros(part.num_rows, np.int64)
            for first in range(0, part.num_rows, _BLOCK):
                n = min(_BLOCK, part.num_rows - first)
                a, b = np.searchsorted(text, [first, first + n])
                counts = np.bincount((text[a:b] - first) * BUCKETS + bucket[a:b], minlength=n * BUCKETS).reshape(n, BUCKETS)
                top = int(counts.max(initial=0)).bit_length()
                if top:
                    kind = np.uint8 if top <= 8 else np.int64
                    weight[first:first + n] = plane_product(bit_planes(counts.astype(kind), top), planes.value)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(words.counts), pa.array(np.bincount(text, minlength=part.num_rows)), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, likelier those that resemble ``target``.

    ``docs`` has doc_id and text, ``target`` text; words are letters, digits and non-ASCII
    characters, with A-Z lower-cased. Returns for each row of ``docs``: doc_id, n_words,
    n_features, weight, score, and rank, which counts the drawn ones from the highest score
    on (equal scores: smaller id first) and is null for the others. The draw depends on seed
    and ids alone.

    Null texts have no words and weigh 0. A null id draws as an empty one and comes first among
    equal scores; repeated rows have equal scores and count each. Without documents or with an
    empty target nothing fails: every bucket then has the share of an unseen one.
    """
    weighed = importance_weights(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    scored = materialize(weighed).withColumn("score", F.col("weight") + noise)
    # Sorted ranges span many tasks; a row's rank is its place in its range after the rows of the ranges before.
    eligible = F.col("n_words") >= min_words
    order = [eligible.desc(), F.desc("score"), F.asc("doc_id")]
    ranged = materialize(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    sizes = ranged.groupBy(part).agg(F.count("*").alias("n"), F.count_if(eligible).alias("n_eligible")).orderBy("part").collect()
    n_drawn = percent * sum(r.n_eligible for r in sizes) // 100
    before = np.cumsum([0] + [r.n for r in sizes]).tolist()
    starts = F.broadcast(docs.sparkSession.createDataFrame(
        [(r.part, start) for r, start in zip(sizes, before)], "part long, before long"))  # a row for each task that wrote
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return ranged.withColumn("part", part).join(starts, "part").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(eligible & (rank <= n_drawn), rank).alias("rank"))


def run_importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark's texts."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return draw_like_target(read("documents"), read("benchmark")).drop("n_words")
