"""Removal of passages that the corpus holds already, to the word.

A passage is repeated when ``size`` consecutive words occur earlier. Every window
of that length has a minimiser, the smallest hash among its four-word groups, and
consecutive windows mostly share one. Such a run is the unit of work:

1. Runs with equal words all over are the same passage: the first one stays. Copies that
   lie close together are settled where the texts are read.
2. Minimisers are counted. Where one has a single run left, none of its windows is repeated,
   and that ends most runs.
3. Where a minimiser has different runs, as at the ends of a passage, each distinct run
   travels as one packed string to the minimiser's bucket. There its windows are cut out
   and sorted, and all but the first of equal ones are repeated. The windows of very large
   buckets travel singly, so that many tasks share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolens.llm.words import SPACED, gram_hashes, gram_starts, list_column, ranges, slices, split_words
from immolens.session import materialize, release

#: Words in the groups whose hashes are compared for the minimiser.
MINIMISER_WORDS = 4
#: Distinct runs beyond which a minimiser's windows are dealt over several tasks.
LARGE_BUCKET = 10_000


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest value in every run of ``width`` values."""
    low, at, reach = values, np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        right = low[step:] < low[:-step]
        low, at = np.where(right, low[step:], low[:-step]), np.where(right, at[step:], at[:-step])
        reach += step
    return at


def window_runs(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with the same minimiser: first window, number of windows,
    minimiser, and a hash of all words. ``starts`` has the windows that lie in one text."""
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    groups = gram_hashes(hashes, MINIMISER_WORDS)
    at = leftmost_minima(groups, size - MINIMISER_WORDS + 1)[starts]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(starts) != 1)]))
    count = np.diff(first, append=len(starts))
    windows = gram_hashes(hashes, size)
    begin = starts[first]
    # The first and the last window cover every word of a run.
    whole = gram_hashes(np.stack([windows[begin], windows[begin + count - 1], count.astype(np.uint64)], 1).ravel(), 3)[::3]
    return begin, count, groups[at[first]].view(np.int64), whole.view(np.int64)


def _copies(run: np.ndarray, place: tuple[np.ndarray, ...]) -> np.ndarray:
    """True for every run that equals one at an earlier place (doc_id, text key, first word)."""
    order = np.lexsort((*place[::-1], run))
    new = np.concatenate([[True], np.diff(run[order]) != 0])[:len(run)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))]
    later = np.zeros(len(run), bool)
    later[order] = np.any([column[order] != column[first] for column in place], axis=0)
    return later


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and a key that tells texts with the same id apart."""
    return docs.select(F.col("doc_id").cast("long"), "text").withColumn("key", F.xxhash64("doc_id", "text"))


def repeated_spans(docs: DataFrame, size: int = 20) -> DataFrame:
    """Runs of windows of ``size`` words that occur earlier in ``docs`` (doc_id, text, and a key for each text).

    Earlier means in a document with a smaller id, or before it in the same one; texts
    with the same id are ordered by key. Returns doc_id, key and spans, an array of
    (start, count): the windows that begin at word ``start`` and the ``count - 1`` words
    after it are repeated. Documents without repeats are left out, and so are null texts
    and rows with a null id. Repeated rows count once.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part["text"], SPACED)
            begin, count, minimiser, whole = window_runs(words.hashes(), gram_starts(words, size), size)
            number = np.diff(np.searchsorted(begin, words.first))
            inside = begin - np.repeat(words.first[:-1], number)
            copied = _copies(whole, (*(np.repeat(part[c].to_numpy(), number) for c in ("doc_id", "key")), inside))
            doc = np.repeat(np.arange(part.num_rows), number)
            columns = [part["doc_id"], part["key"]]
            hashed, counted = pa.int64(), pa.int32()
            for chosen, fields in ((~copied, ((minimiser, hashed), (whole, hashed), (inside, counted), (count, counted))),
                                   (copied, ((inside, counted), (count, counted)))):
                held = np.bincount(doc[chosen], minlength=part.num_rows)
                columns += [list_column(values[chosen], held, kind) for values, kind in fields]
            yield pa.RecordBatch.from_arrays(columns, names=[
                "doc_id", "key", "minimiser", "run", "start", "count", "copy_start", "copy_count"])

    known = docs.where("doc_id is not null")
    described = materialize(known.mapInArrow(describe, (
        "doc_id long, key long, minimiser array<long>, run array<long>, start array<int>, count array<int>, "
        "copy_start array<int>, copy_count array<int>")))
    near_copies = materialize(described.where(F.size("copy_start") > 0).select(
        "doc_id", "key", F.inline(F.arrays_zip("copy_start", "copy_count"))).toDF("doc_id", "key", "start", "count"))
    runs = described.select("doc_id", "key", F.inline(F.arrays_zip("minimiser", "run", "start", "count"))).toDF(
        "doc_id", "key", "minimiser", "run", "start", "count")
    repeated = described.select(F.explode("minimiser").alias("minimiser")).groupBy("minimiser").agg(
        F.count("*").alias("n")).where("n > 1").drop("n")
    met = materialize(runs.join(repeated, "minimiser"))
    release(described)

    place = F.struct("doc_id", "key", "start")
    firsts = materialize(met.groupBy("minimiser", "run").agg(F.min(F.struct("doc_id", "key", "start", "count")).alias("first")))
    copies = met.join(firsts, ["minimiser", "run"]).where(
        place != F.struct("first.doc_id", "first.key", "first.start")).select("doc_id", "key", "start", "count")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part["text"], SPACED)
            hashes = words.hashes()
            for first, doc_id, key, todo in zip(words.first, part["doc_id"].to_pylist(), part["key"].to_pylist(), part["runs"]):
                start, count = (todo.values.field(k).to_numpy() for k in ("start", "count"))
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_id] * len(start), pa.int64()), pa.array([key] * len(start), pa.int64()), pa.array(start),
                    todo.values.field("minimiser"), todo.values.field("large"),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(first + start, first + start + count + size - 1)],
                             pa.binary())], names=["doc_id", "key", "start", "minimiser", "large", "packed"])

    mixed = firsts.groupBy("minimiser").agg(F.count("*").alias("runs")).where("runs > 1").select(
        "minimiser", (F.col("runs") > LARGE_BUCKET).alias("large"))
    todo = firsts.join(mixed, "minimiser").groupBy("first.doc_id", "first.key").agg(
        F.collect_list(F.struct("first.start", "first.count", "minimiser", "large")).alias("runs"))
    packed = known.join(todo.hint("shuffle_hash"), ["doc_id", "key"]).mapInArrow(
        pack, "doc_id long, key long, start int, minimiser long, large boolean, packed binary")

    width = 8 * size
    last = ((F.length("packed") - width) / 8).cast("int")
    window = lambda k: F.substring("packed", k * 8 + 1, F.lit(width))
    singly = F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
        (F.col("start") + k).alias("start"), F.pmod(F.xxhash64(window(k)), F.lit(1024)).alias("share"), window(k).alias("packed")))
    whole = F.array(F.struct("start", F.lit(0).cast("long").alias("share"), "packed"))
    arrived = packed.select("doc_id", "key", "minimiser", F.inline(F.when(F.col("large"), singly).otherwise(whole))).repartition(
        "minimiser", "share")
    windows = arrived.select("*", F.explode(F.sequence(F.lit(0), last)).alias("k")).select(
        "doc_id", "key", "minimiser", "share", (F.col("start") + F.col("k")).alias("start"), F.xxhash64(window(F.col("k"))).alias("window"))
    in_order = Window.partitionBy("minimiser", "share", "window").orderBy("doc_id", "key", "start")
    later = windows.withColumn("rank", F.rank().over(in_order)).where("rank > 1").select(
        "doc_id", "key", "start", F.lit(1).alias("count"))
    return near_copies.union(copies).union(later).groupBy("doc_id", "key").agg(F.collect_set(F.struct("start", "count")).alias("spans"))


def without_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) without the words of passages that occur earlier.

    Returns doc_id, n_words, n_removed and kept, the words that stay joined by one
    space, one row for each row of ``docs``. What is repeated is judged on the input,
    not on what is left. A null text has no words; rows with a null id stay whole. Texts
    with the same id are told apart, and repeated rows all keep what the first one keeps.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = split_words(part["text"], SPACED)
            change = np.zeros(len(words.starts) + 1, np.int64)
            spans = part["spans"]
            first = np.repeat(words.first[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
            start, count = (spans.flatten().field(k).to_numpy() for k in ("start", "count"))
            np.add.at(change, first + start, 1)
            np.add.at(change, first + start + count + size - 1, -1)
            stay = np.cumsum(change)[:-1] == 0
            data, kept = words.data.tobytes(), np.concatenate([[0], np.cumsum(stay)])[words.first]
            starts, ends = words.starts[stay].tolist(), words.ends[stay].tolist()
            texts = [b" ".join([data[i:j] for i, j in zip(starts[a:b], ends[a:b])]) for a, b in zip(kept, kept[1:])]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(words.counts), pa.array(words.counts - np.diff(kept)),
                pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    keyed = _keyed(docs)
    return keyed.join(repeated_spans(keyed, size).hint("shuffle_hash"), ["doc_id", "key"], "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that each document keeps when passages of 20 words that occur earlier go."""
    return without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
