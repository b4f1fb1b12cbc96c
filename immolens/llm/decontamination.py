"""Benchmark decontamination with a positional inverted index.

:func:`build_index` stores, for every stretch of the corpus, which words occur
and at which positions. :func:`search` looks benchmark phrases up in it: it takes
the posting list of the phrase's rarest word in the stretch, and keeps only the
places where the next rarest word stands at its proper distance, and so on. With
``slop`` each word may stand up to that many positions off, which finds near
matches as well as exact ones.

The corpus is read once and never shuffled. Phrases are held against all of it in
blocks of at most ``BLOCK_WORDS`` words, so what is broadcast is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolens.llm.words import ALNUM, list_column, ranges, slices, split_words
from immolens.session import materialize

#: Words of benchmark phrases that are broadcast at once.
BLOCK_WORDS = 2_000_000

_INDEX = ("shard long, doc_ids array<long>, n_words array<int>, terms binary, list_ends binary, "
          "positions binary")
_HITS = "shard long, place int, item_id string, hit array<int>"


def build_index(docs: DataFrame) -> DataFrame:
    """Positional inverted index of ``docs`` (doc_id, text), one row per stretch of about 4 MB.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    Each row lists its documents, its distinct words (as sorted hashes) and each
    word's positions, counted through the stretch. A null text has no words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for part in slices(batches):
            words = split_words(part["text"], ALNUM, lower=True)
            hashes = words.hashes()
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            ends = np.flatnonzero(np.diff(hashes, append=~hashes[-1:])) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array([shard]),
                list_column(part["doc_id"], [part.num_rows], pa.int64()),
                list_column(words.counts, [part.num_rows], pa.int32()),
                pa.array([hashes[ends - 1].tobytes()], pa.binary()),
                pa.array([ends.astype(np.uint32).tobytes()], pa.binary()),
                pa.array([order.astype(np.uint32).tobytes()], pa.binary()),
            ], names=["shard", "doc_ids", "n_words", "terms", "list_ends", "positions"])
            shard += 1

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _INDEX))


class Phrases:
    """A block of phrases: every window of ``size`` words of each item, or a shorter item whole."""

    def __init__(self, items: list[tuple[str, np.ndarray]], size: int):
        self.items = [item for item, _ in items]
        lengths = np.array([len(words) for _, words in items])
        self.terms = np.concatenate([words for _, words in items])
        windows = np.maximum(lengths - size + 1, 1)
        self.item = np.repeat(np.arange(len(items)), windows)
        self.start = ranges(np.cumsum(lengths) - lengths, windows)
        self.size = np.repeat(np.minimum(lengths, size), windows)


def phrase_blocks(benchmark: DataFrame, size: int, block_words: int) -> Iterator[Phrases]:
    """Benchmark items (item_id, text) as blocks of phrases; items without words are left out."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part["text"], ALNUM, lower=True)
            bounds, hashes = words.first, words.hashes()
            yield pa.RecordBatch.from_arrays([part["item_id"], pa.array(
                [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                names=["item_id", "words"])

    held: list[tuple[str, np.ndarray]] = []
    n = 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        hashed, "item_id string, words binary").where(F.length("words") > 0)
    for row in items.toLocalIterator():
        words = np.frombuffer(row.words, np.uint64)
        if held and n + len(words) > block_words:
            yield Phrases(held, size)
            held, n = [], 0
        held.append((row.item_id, words))
        n += len(words)
    if held:
        yield Phrases(held, size)


def _places(terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, doc_ends: np.ndarray,
            found: np.ndarray, slop: int) -> np.ndarray:
    """Where the phrase whose words are the index's terms ``found`` begins."""
    starts = np.where(found > 0, ends[found - 1], 0)
    offsets = np.argsort(ends[found] - starts, kind="stable")  # the rarest word first
    places = None
    for k in offsets:
        postings = positions[starts[k]:ends[found[k]]].astype(np.int64) - k
        if places is None:
            places = postings
            continue
        near = np.searchsorted(postings, places - slop)
        near_enough = near < len(postings)
        near_enough[near_enough] = postings[near[near_enough]] <= places[near_enough] + slop
        places = places[near_enough]
        if not len(places):
            return places
    size = len(found)
    document = np.searchsorted(doc_ends, places, "right")
    return places[(places >= 0) & (np.searchsorted(doc_ends, places + size - 1, "right") == document)]


def search(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Matches of a block of phrases: for each document (shard and place in it) and item, the
    positions of the document's words that lie in a match."""
    spark = index.sparkSession
    block = spark.sparkContext.broadcast(phrases)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = block.value
        for batch in batches:
            for row in batch.to_pylist():
                terms, ends, positions = (np.frombuffer(row[c], t) for c, t in (
                    ("terms", np.uint64), ("list_ends", np.uint32), ("positions", np.uint32)))
                if not len(terms):
                    continue
                doc_ends = np.cumsum(row["n_words"])
                found = np.minimum(np.searchsorted(terms, query.terms), len(terms) - 1)
                missing = np.concatenate([[0], np.cumsum(terms[found] != query.terms)])
                alive = np.flatnonzero(missing[query.start + query.size] == missing[query.start])
                hits: dict[tuple[int, int], list[np.ndarray]] = {}
                for w in alive:
                    a, n = query.start[w], query.size[w]
                    places = _places(terms, ends, positions, doc_ends, found[a:a + n], slop)
                    for place in places:
                        doc = int(np.searchsorted(doc_ends, place, "right"))
                        hits.setdefault((doc, query.item[w]), []).append(np.arange(place, place + n))
                if hits:
                    before = np.concatenate([[0], doc_ends])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["shard"]] * len(hits)),
                        pa.array([doc for doc, _ in hits], pa.int32()),
                        pa.array([query.items[item] for _, item in hits], pa.string()),
                        pa.array([np.unique(np.concatenate(v)) - before[doc]
                                  for (doc, _), v in hits.items()], pa.list_(pa.int32())),
                    ], names=["shard", "place", "item_id", "hit"])

    return index.mapInArrow(look_up, _HITS)


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, slop: int = 0,
                  min_share: float = 0.05, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. A document's word is hit when it lies in an occurrence of ``size``
    consecutive words of an item (an item with fewer words counts whole). Returns
    one row for each row of ``docs``: doc_id, n_words, n_hit, items (ids as sorted
    text), and contaminated, which is true when at least ``min_share`` of the words
    are hit, and at least one.

    Null or empty texts have no words and are clean; null or repeated ids are
    judged row by row; items without words match nothing, and without items every
    document is clean.
    """
    index = build_index(docs)
    hits = None
    for phrases in phrase_blocks(benchmark, size, block_words):
        found = materialize(search(index, phrases, slop))
        hits = found if hits is None else hits.unionByName(found)
    every = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "doc")).select(
        "shard", "place", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").cast("long").alias("n_words"))
    if hits is None:
        hits = index.sparkSession.createDataFrame([], _HITS)
    by_doc = hits.groupBy("shard", "place").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return every.join(by_doc, ["shard", "place"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= min_share * F.col("n_words"))).alias("contaminated"))


def run_benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contamination of every document by 13-word phrases of the benchmark, with the
    matching items as a digest."""
    found = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
